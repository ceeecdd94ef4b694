"""Model bundles: the artifacts required for inference, stored as JSON and Parquet."""

import fnmatch
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from surgeline import files
from surgeline.operators.digests import compute_content_version
from surgeline.sources.schemas import TREES_SCHEMA, read_input

_STATIONS_SCHEMA = "station_name string, station_idx int, st_mean double, st_std double"
_SETTING_FIELDS = (
    "model_type",
    "hist_days",
    "future_days",
    "per_day_features",
    "calib_bias",
    "n_stations",
)


class IncompleteBundleError(Exception):
    """Raised when a bundle directory has missing or truncated files."""


@dataclass(frozen=True, eq=False)
class Bundle:
    """An ensemble of boosted-tree models and the layout of their feature vector.

    The vector holds ``hist_days`` blocks of ``per_day_features``, oldest day first; then st_mean,
    st_std, latitude and longitude; then a one-hot station encoding of length ``n_stations``.

    Attributes:
        calib_bias: Calibration offset added to the log odds of the models' mean probability.
        stations: The station vocabulary (station_name, station_idx) with each station's training
            st_mean and st_std, which are null if they were not recorded.
        trees: One row per tree: model_no, tree_id (ascending in boosting order) and nodes.
        metadata: Training details and evaluation metrics.
    """

    model_type: str
    hist_days: int
    future_days: int
    per_day_features: list[str]
    calib_bias: float
    n_stations: int
    stations: DataFrame
    trees: DataFrame
    metadata: dict = field(default_factory=dict)


def load_catalog_bundles(spark: SparkSession, data_dir: str) -> dict[int, Bundle]:
    """Load all bundles from the model_bundles and bundle_trees tables, keyed by bundle ID.

    Only the settings are collected to the driver; vocabularies and trees stay on the executors.
    """
    rows = _read_catalog_settings(spark, data_dir).collect()
    if not rows:
        raise ValueError(f"{data_dir} holds no bundle")
    return {row.bundle_id: _load_catalog_bundle(spark, data_dir, row) for row in rows}


def load_latest_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the catalog bundle with the highest ID; see ``load_catalog_bundles``."""
    row = (
        _read_catalog_settings(spark, data_dir)
        .orderBy("bundle_id", ascending=False)
        .first()
    )
    if row is None:
        raise ValueError(f"{data_dir} holds no bundle")
    return _load_catalog_bundle(spark, data_dir, row)


def bundle_version(bundle: Bundle) -> dict:
    """Return a JSON-serializable fingerprint of everything that affects a bundle's forecasts."""
    versions = {
        name: compute_content_version(getattr(bundle, name))
        for name in ("trees", "stations")
    }
    return {name: getattr(bundle, name) for name in _SETTING_FIELDS} | versions


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_bundle`` has completed at ``path``."""
    return files.exists(spark, f"{path}/manifest.json")


def save_bundle(bundle: Bundle, path: str, replace: bool = False) -> None:
    """Write a bundle to a self-contained, portable directory.

    The manifest is written last, so readers never see a partially written bundle.

    Args:
        replace: Allow replacing an existing bundle. Readers load the existing bundle until the
            next manifest version is published, and its files are not deleted.
    """
    spark = bundle.trees.sparkSession
    current_manifest = _read_latest_manifest(spark, path)
    if current_manifest and not replace:
        raise FileExistsError(f"{path} already holds a bundle")
    attempt_id = uuid.uuid4().hex
    artifacts = {}
    for name, df in (("trees", bundle.trees), ("stations", bundle.stations)):
        folder = f"{name}-{attempt_id}"
        df.write.parquet(f"{path}/{folder}")
        file_uris = (
            spark.read.schema(df.schema).parquet(f"{path}/{folder}").inputFiles()
        )
        relative_paths = sorted(
            f"{folder}/{uri.rpartition('/')[2]}" for uri in file_uris
        )
        sizes = {
            file: files.size_in_bytes(spark, f"{path}/{file}")
            for file in relative_paths
        }
        artifacts[name] = {"folder": folder, "sizes": sizes}
    settings = {name: getattr(bundle, name) for name in _SETTING_FIELDS}
    version = current_manifest.get("version", 1) + 1 if current_manifest else 1
    manifest = {
        **settings,
        "metadata": bundle.metadata,
        "parts": artifacts,
        "version": version,
    }
    name = f"manifest_{version:06d}.json" if current_manifest else "manifest.json"
    files.write_json_atomic(spark, f"{path}/{name}", manifest)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a bundle from a directory.

    Raises:
        IncompleteBundleError: If the manifest or a file that it lists is missing or truncated.
    """
    manifest = _read_latest_manifest(spark, path)
    if not manifest:
        raise IncompleteBundleError(f"{path} has no manifest")
    artifacts = manifest["parts"]

    def read_artifact(name: str, schema: str) -> DataFrame:
        for relative_path, expected_size in artifacts[name]["sizes"].items():
            file = f"{path}/{relative_path}"
            if (
                not files.exists(spark, file)
                or files.size_in_bytes(spark, file) != expected_size
            ):
                raise IncompleteBundleError(f"{file} is absent or damaged")
        return spark.read.schema(schema).parquet(f"{path}/{artifacts[name]['folder']}")

    settings = {name: manifest[name] for name in (*_SETTING_FIELDS, "metadata")}
    return Bundle(
        **settings,
        stations=read_artifact("stations", _STATIONS_SCHEMA),
        trees=read_artifact("trees", TREES_SCHEMA),
    )


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    if not is_published(spark, path):
        return {}
    latest_name = max(fnmatch.filter(files.list_names(spark, path), "manifest*.json"))
    return files.read_json(spark, f"{path}/{latest_name}")


def _read_catalog_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_df = read_input(spark, data_dir, "model_bundles")
    with_counts_df = catalog_df.selectExpr("*", "size(station_names) AS n_stations")
    return with_counts_df.select("bundle_id", *_SETTING_FIELDS)


def _load_catalog_bundle(spark: SparkSession, data_dir: str, row: Row) -> Bundle:
    bundle_df, trees_df = (
        read_input(spark, data_dir, name).filter(f"bundle_id = {row.bundle_id}")
        for name in ("model_bundles", "bundle_trees")
    )
    stations_df = bundle_df.selectExpr(
        "posexplode(station_names) AS (station_idx, station_name)",
        "double(NULL) AS st_mean",
        "double(NULL) AS st_std",
    )
    return Bundle(
        **{name: row[name] for name in _SETTING_FIELDS},
        stations=stations_df,
        trees=trees_df.select("model_no", "tree_id", "nodes"),
    )
