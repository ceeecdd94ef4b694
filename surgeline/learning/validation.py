"""Cross-validation of a classifier on held-out stations and later time periods."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from surgeline.learning.boosting import TreeParams, fit_classifier
from surgeline.learning.matrix import training_matrix
from surgeline.learning.scoring import score_examples
from surgeline.operators.examples import EXAMPLE_KEY
from surgeline.operators.grouping import summarize
from surgeline.options import TrainingOptions
from surgeline.session import run_concurrently, scratch_table

# Each fold caches its own examples. Above this count, a single fold saturates the executors,
# and concurrent folds would only evict each other's cached data.
MAX_PARALLEL_EXAMPLES = 10_000_000


def held_out_station_validation(
    examples: DataFrame, params: TreeParams, options: TrainingOptions, n_folds: int = 3
) -> DataFrame:
    """Score each fold of stations, as unknown stations, with a model fitted on the other folds."""
    folds_df = examples.selectExpr("*", f"pmod(station_idx, {n_folds}) AS fold")
    masked_df = folds_df.withColumn("station_idx", expr("int(NULL)"))
    return _cross_validate(
        folds_df, masked_df, range(n_folds), "fold != {}", params, options
    )


def walk_forward_validation(
    examples: DataFrame, params: TreeParams, options: TrainingOptions, n_folds: int = 4
) -> DataFrame:
    """Split each station's examples by time; score each fold after training on all earlier ones."""
    folds_df = _assign_time_folds(examples, n_folds)
    return _cross_validate(
        folds_df, folds_df, range(1, n_folds), "fold < {}", params, options
    )


def _assign_time_folds(examples: DataFrame, n_folds: int) -> DataFrame:
    """Add a chronological ``fold`` column. Only the keys are sorted to find the fold boundaries."""
    time_key = "struct(future_start, hist_start)"
    position = (
        "row_number() OVER (PARTITION BY station ORDER BY future_start, hist_start) - 1"
    )
    keys = examples.selectExpr(
        "station AS _station",
        f"{time_key} AS moment",
        f"bigint({position}) AS position",
        "count(*) OVER (PARTITION BY station) AS n",
    )
    start_conditions = {
        f"_start_{fold}": f"position = ({fold} * n + {n_folds - 1}) DIV {n_folds}"
        for fold in range(n_folds)
    }
    boundaries = summarize(
        keys.filter(" OR ".join(start_conditions.values())),
        ["_station"],
        *(
            f"min(if({cond}, moment, NULL)) AS {name}"
            for name, cond in start_conditions.items()
        ),
    )
    n_started_expr = " + ".join(
        f"if({time_key} >= {name}, 1, 0)" for name in start_conditions
    )
    joined = examples.join(scratch_table(boundaries), expr("station <=> _station"))
    return joined.selectExpr("*", f"{n_started_expr} - 1 AS fold").drop(
        *boundaries.columns
    )


def _cross_validate(
    train_df: DataFrame,
    test_df: DataFrame,
    folds: Iterable[int],
    train_filter: str,
    params: TreeParams,
    options: TrainingOptions,
) -> DataFrame:
    """Return each test example's label, fold, ``prob`` and training set size (``n_train``)."""

    def score_fold(fold: int) -> DataFrame:
        test_fold = test_df.filter(f"fold = {fold}")
        with training_matrix(
            train_df.filter(train_filter.format(fold)), options
        ) as matrix:
            if matrix.n_examples:
                trees = fit_classifier(
                    matrix, params, options.round_limit, options.seed
                )
                scored = score_examples(test_fold, trees, matrix.width)
            else:
                scored = test_fold.selectExpr("*", "double(NULL) AS prob")
        n_train_expr = f"{matrix.n_examples}L AS n_train"
        return scored.selectExpr(*EXAMPLE_KEY, "label", "fold", n_train_expr, "prob")

    if train_df.count() > MAX_PARALLEL_EXAMPLES:
        return reduce(DataFrame.union, map(score_fold, folds))
    return reduce(
        DataFrame.union, run_concurrently(train_df.sparkSession, score_fold, folds)
    )
