"""Export catalogued bundles to separate directories and verify them by reloading."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from surgeline.operators.grouping import summarize
from surgeline.session import run_concurrently, create_summary_df
from surgeline.sources.bundles import (
    Bundle,
    IncompleteBundleError,
    load_bundle,
    save_bundle,
)

_SETTINGS_SCHEMA = (
    "bundle_id bigint, model_type string, hist_days int, future_days int, calib_bias double, "
    "per_day_features array<string>"
)


def export_bundles(bundles: dict[int, Bundle], out_dir: str) -> dict[int, Bundle]:
    """Save each bundle as ``bundle-<id>`` and return the reloaded copies.

    Raises:
        IncompleteBundleError: If a copy's trees or their order differ from the original's.
    """
    spark = _get_spark_session(bundles)

    def save_and_reload(bundle_id: int) -> Bundle:
        path = f"{out_dir}/bundle-{bundle_id}"
        save_bundle(bundles[bundle_id], path)
        return load_bundle(spark, path)

    reloaded = dict(zip(bundles, run_concurrently(spark, save_and_reload, bundles)))
    all_trees = _union_bundles(bundles, "trees").selectExpr("*", "1 AS side")
    all_trees = all_trees.union(_union_bundles(reloaded, "trees").selectExpr("*", "-1"))
    count_diffs = summarize(
        all_trees, ["bundle_id", "model_no", "tree_id", "nodes"], "sum(side) AS surplus"
    )
    if mismatch := count_diffs.filter("surplus != 0").first():
        raise IncompleteBundleError(
            f"Bundle {mismatch.bundle_id} lost tree {mismatch.tree_id}"
        )
    return reloaded


def describe_bundles(bundles: dict[int, Bundle]) -> DataFrame:
    """Return the model size, sum of leaf values and bundle settings per bundle_id and model_no."""
    model_stats = summarize(
        _union_bundles(bundles, "trees"),
        ["bundle_id", "model_no"],
        "int(count(*)) AS n_trees",
        "sum(size(nodes)) AS n_nodes",
        "sum(aggregate(nodes.leaf, 0D, (total, leaf) -> total + coalesce(leaf, 0))) AS leaf_sum",
    )
    settings = [
        {"bundle_id": bundle_id, **vars(bundle)}
        for bundle_id, bundle in bundles.items()
    ]
    vocabularies = summarize(
        _union_bundles(bundles, "stations"),
        ["bundle_id"],
        "sort_array(collect_list(struct(station_idx, station_name))).station_name AS station_names",
    )
    return (
        model_stats.join(
            create_summary_df(_get_spark_session(bundles), settings, _SETTINGS_SCHEMA),
            "bundle_id",
        )
        .join(vocabularies, "bundle_id", "left")
        .withColumn("station_names", coalesce("station_names", array()))
    )


def _get_spark_session(bundles: dict[int, Bundle]):
    return next(iter(bundles.values())).trees.sparkSession


def _union_bundles(bundles: dict[int, Bundle], attr_name: str) -> DataFrame:
    dfs = (
        getattr(bundle, attr_name).selectExpr(f"{bundle_id}L AS bundle_id", "*")
        for bundle_id, bundle in bundles.items()
    )
    return reduce(DataFrame.unionByName, dfs)
