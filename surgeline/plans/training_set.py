"""Build and load the labelled train/validation dataset shared by all model fits."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from surgeline.operators.daily import (
    ROLLUP_COLUMNS,
    compute_daily_partials,
    merge_daily_partials,
)
from surgeline.operators.examples import (
    chronological_split,
    build_labelled_vectors,
    format_examples,
    class_balance_by_split,
)
from surgeline.operators.features import DAY_FEATURES, attach_station_stats
from surgeline.operators.floods import flag_exceedance, resolve_thresholds_with_stats
from surgeline.operators.vectors import build_station_vocabulary
from surgeline.options import TrainingOptions
from surgeline.session import materialize
from surgeline.sources.tables import CommitLog, Table

log = logging.getLogger(__name__)

_VOCABULARY_COLUMNS = ["station_name", "st_mean", "st_std", "station_idx"]


class NoExamplesError(ValueError):
    """Raised when the readings produce no examples or the validation split is empty."""


@dataclass(frozen=True)
class TrainingSet:
    """A persisted training set and its metadata.

    Attributes:
        examples: Labelled examples with columns station, hist_start, future_start, features,
            station_idx, label and is_val.
        stations: The station vocabulary, with each station's st_mean and st_std.
        layout: Metadata holding the window lengths, feature order, reading count, and class
            balance of 'train', 'val' and 'all'.
    """

    examples: DataFrame
    stations: DataFrame
    layout: dict

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.examples.filter("NOT is_val")

    @property
    def val(self) -> DataFrame:
        """The validation split. Raises ``NoExamplesError`` if it is empty."""
        if not self.size("val"):
            raise NoExamplesError(
                "No station has enough examples to hold some out for validation"
            )
        return self.examples.filter("is_val")

    def size(self, subset: str) -> int:
        """Return the number of examples in 'train', 'val' or 'all'."""
        balance = self.layout["balance"][subset]
        return balance["n_pos"] + balance["n_neg"]


def build_training_set(
    readings: DataFrame,
    thresholds: DataFrame | None,
    path: str,
    options: TrainingOptions,
    packed: bool = False,
) -> TrainingSet:
    """Build and write the ``examples`` and ``stations`` tables from readings and thresholds.

    The readings are scanned once. The ``layout`` metadata is written last, next to the tables,
    and serves as the completion marker.

    Args:
        packed: Encode ``features`` with ``pack_floats``, which makes them much faster to read
            during training and scoring.

    Raises:
        NoExamplesError: If no station has a valid history window followed by a full forecast
            horizon.
    """
    return build_training_set_from_partials(
        compute_daily_partials(readings), thresholds, path, options, packed
    )


def build_training_set_from_partials(
    partials: DataFrame,
    thresholds: DataFrame | None,
    path: str,
    options: TrainingOptions,
    packed: bool = False,
) -> TrainingSet:
    """Like ``build_training_set``, but takes partial aggregates from ``compute_daily_partials``."""
    spark = partials.sparkSession
    daily_with_counts = materialize(merge_daily_partials(partials))
    daily = daily_with_counts.select(*ROLLUP_COLUMNS)
    stations_table = Table(spark, f"{path}/stations")
    stations = resolve_thresholds_with_stats(
        daily,
        thresholds,
        store=lambda df: stations_table.replace(build_station_vocabulary(df)),
    )

    enriched = daily.join(
        stations.select("station_name", "station_idx", "thr_used"), "station_name"
    )
    flagged = flag_exceedance(attach_station_stats(enriched))
    vectors = build_labelled_vectors(
        flagged, options.hist_days, options.future_days, packed
    )
    split = chronological_split(vectors, options.val_frac)
    examples = Table(spark, f"{path}/examples", dense=not packed).replace(
        format_examples(split, "features", "station_idx", "label", "is_val")
    )

    balance = {
        row.subset: row.asDict() for row in class_balance_by_split(examples).collect()
    }
    if not balance["all"]["n_pos"] + balance["all"]["n_neg"]:
        raise NoExamplesError(
            f"No station has {options.hist_days} days with levels and {options.future_days} more"
        )
    for counts in balance.values():
        log.info(
            "%(subset)s: %(n_pos)d positive, %(n_neg)d negative, rate %(pos_rate).4f",
            counts,
        )
    commit_log = CommitLog(spark, f"{path}/layout")
    layout = commit_log.add(
        commit_log.latest(),
        hist_days=options.hist_days,
        future_days=options.future_days,
        val_frac=options.val_frac,
        per_day_features=list(DAY_FEATURES),
        balance=balance,
        n_readings=daily_with_counts.selectExpr("sum(n_readings)").first()[0],
    )
    return TrainingSet(examples, stations.select(_VOCABULARY_COLUMNS), layout)


def load_training_set(spark: SparkSession, path: str) -> TrainingSet | None:
    """Load the training set at ``path``, or return None if none has been committed."""
    layout = CommitLog(spark, f"{path}/layout").latest()
    if not layout:
        return None
    examples_table = Table(spark, f"{path}/examples")
    stations_table = Table(spark, f"{path}/stations")
    return TrainingSet(
        examples_table.read(), stations_table.read().select(_VOCABULARY_COLUMNS), layout
    )
