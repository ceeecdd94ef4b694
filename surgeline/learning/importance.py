"""Permutation feature importance for a fitted model (Breiman, "Random Forests", 2001)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from surgeline.functions.probability import log_loss
from surgeline.learning.binning import to_feature_matrix
from surgeline.learning.scoring import score_examples
from surgeline.operators.features import DAY_FEATURES, STATION_FEATURES
from surgeline.operators.vectors import feature_width
from surgeline.session import create_summary_df, get_parallelism

_REPORT_SCHEMA = (
    "kind string, name string, rank int, n_splits bigint, logloss_increase double"
)
_RING_SIZE = 100
_BASELINE_SWAP = -1


def get_feature_groups(
    hist_days: int, features: Sequence[str]
) -> dict[tuple[str, str], range]:
    """Map (kind, name) to the vector indices of each daily feature, history day and station value.

    The index just past the ``features`` vector represents all station indicators.
    """
    n_daily = len(features)
    hist_width = hist_days * len(features)
    return {
        **{
            ("daily_feature", name): range(i, hist_width, n_daily)
            for i, name in enumerate(features)
        },
        **{
            ("history_day", f"day_{day + 1}"): range(day * n_daily, (day + 1) * n_daily)
            for day in range(hist_days)
        },
        **{
            ("station_value", name): range(hist_width + i, hist_width + i + 1)
            for i, name in enumerate((*STATION_FEATURES, "station_indicator"))
        },
    }


def permutation_importance(
    examples: DataFrame,
    trees: DataFrame,
    hist_days: int,
    features: Sequence[str] = DAY_FEATURES,
) -> DataFrame:
    """Rank the groups from ``get_feature_groups`` by permutation importance within each kind.

    ``logloss_increase`` is the increase in log loss when the group's values are permuted across
    examples. ``n_splits`` counts the nodes that split on the group; if there are none, the increase
    is exactly 0.
    """
    width = feature_width(hist_days, features)
    groups = get_feature_groups(hist_days, features)
    split_nodes = trees.selectExpr("inline(nodes)").filter("leaf IS NULL")
    split_counts = dict(
        split_nodes.groupBy(expr(f"least(feature, {width})")).count().collect()
    )
    used_indices = [
        [i for i in indices if i in split_counts] for indices in groups.values()
    ]
    swaps = {
        _BASELINE_SWAP: [],
        **{group: idx for group, idx in enumerate(used_indices) if idx},
    }

    scored = score_examples(
        _permute_features(_with_permutation_partner(examples), swaps, width),
        trees,
        width,
    )
    losses = dict(scored.groupBy("swap").agg(avg(log_loss("prob", "label"))).collect())
    rows = [
        {
            "kind": kind,
            "name": name,
            "n_splits": sum(split_counts[i] for i in used_indices[group]),
            "logloss_increase": (
                losses[group] - losses[_BASELINE_SWAP] if group in losses else 0.0
            ),
        }
        for group, (kind, name) in enumerate(groups)
    ]
    order_by = "logloss_increase DESC, n_splits DESC, name"
    rank_expr = f"row_number() OVER (PARTITION BY kind ORDER BY {order_by})"
    return create_summary_df(examples.sparkSession, rows, _REPORT_SCHEMA).withColumn(
        "rank", expr(rank_expr)
    )


def _with_permutation_partner(examples: DataFrame) -> DataFrame:
    """Hash examples into small buckets and add the next row's vector, cyclically, as ``partner``."""
    n_buckets = examples.count() // _RING_SIZE + 1
    bucketed = examples.selectExpr(
        "*", "xxhash64(station, hist_start) AS lot", f"pmod(lot, {n_buckets}) AS ring"
    )
    vector = "struct(features, station_idx)"
    window = "(PARTITION BY ring ORDER BY lot)"
    return bucketed.repartition(
        get_parallelism(examples.sparkSession), "ring"
    ).selectExpr(
        "label",
        "features",
        "station_idx",
        f"coalesce(lead({vector}) OVER {window}, first({vector}) OVER {window}) AS partner",
    )


def _permute_features(
    pairs: DataFrame, swaps: dict[int, list[int]], width: int
) -> DataFrame:
    """Emit one vector per example and ``swap``, using the partner's values at the swap's indices."""
    flattened = pairs.selectExpr(
        *("label", "features", "station_idx"),
        *("partner.features AS other_features", "partner.station_idx AS other_idx"),
    )

    def permute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            original, partner = (
                to_feature_matrix(batch[name], width)
                for name in ("features", "other_features")
            )
            offsets = np.arange(0, original.size + 1, width, dtype=np.int32)
            for swap, indices in swaps.items():
                features = np.where(
                    np.isin(np.arange(width), indices), partner, original
                )
                yield pa.record_batch(
                    {
                        "swap": np.full(len(batch), swap, np.int32),
                        "label": batch["label"],
                        "features": pa.ListArray.from_arrays(offsets, features.ravel()),
                        "station_idx": batch[
                            "other_idx" if width in indices else "station_idx"
                        ],
                    }
                )

    schema = pairs.selectExpr("0 AS swap", "label", "features", "station_idx").schema
    return flattened.mapInArrow(permute_batches, schema)
