"""Classification metrics for probabilities (``prob``) and 0/1 ``label``, overall or per group.

A probability at or above a cutoff predicts 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from surgeline.functions.probability import log_loss, floor_percent
from surgeline.operators.grouping import summarize

COUNTS = ("tp", "fp", "fn", "tn")
METRICS = ("f1", "acc", "mcc")
# The bounds of the cutoff sweep and the decision cutoff for forecasts, as integer percentages.
LOWEST_CUTOFF = 2
HIGHEST_CUTOFF = 98
DECISION_CUTOFF = 50
# A trial's score is its best F1 plus this weight times the accuracy at the same cutoff.
ACCURACY_WEIGHT = 0.03
_RANK_BINS_PER_OCTAVE = 4096


def confusion_counts(
    scores: DataFrame, cutoff: float = DECISION_CUTOFF / 100, by: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives, ignoring null probabilities."""
    return summarize(scores, by, *_confusion_counts_sql("prob", cutoff)).toDF(
        *by, *COUNTS
    )


def compare_forecasts(
    scores: DataFrame, forecasts: Sequence[str], name_column: str
) -> DataFrame:
    """Compute counts and metrics at 0.5 per probability column, identified in ``name_column``."""
    stack_args = ", ".join(
        f"'{forecast}', {', '.join(_confusion_counts_sql(forecast, DECISION_CUTOFF / 100))}"
        for forecast in forecasts
    )
    counts = scores.selectExpr(f"stack({len(forecasts)}, {stack_args})")
    return binary_metrics(counts.toDF(name_column, *COUNTS))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Add F1, accuracy and Matthews correlation, each 0 where its denominator is 0.

    Products use double precision because they can overflow 64-bit integers at about 110,000 rows.
    """
    mcc_denominator = "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    return counts.selectExpr(
        "*",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0) AS acc",
        f"coalesce(try_divide(double(tp) * tn - double(fp) * fn, {mcc_denominator}), 0) AS mcc",
    )


def score_histogram(
    scores: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count positives and negatives per group and one-percent probability bin (``reached``).

    These roughly 100 rows per group are sufficient to compute the metrics at every cutoff.
    """
    return summarize(
        scores.withColumn("reached", floor_percent("prob")),
        [*by, "reached"],
        f"sum(if(label = 1, {weight}, 0)) AS n_pos",
        f"sum(if(label = 0, {weight}, 0)) AS n_neg",
    )


def sweep_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics per group and ``cutoff_pct`` from a score histogram."""
    partitioned = histogram.repartition(*by) if by else histogram.coalesce(1)
    cutoffs = f"explode(sequence({LOWEST_CUTOFF}, {HIGHEST_CUTOFF})) AS cutoff_pct"
    counts = summarize(
        partitioned.selectExpr("*", cutoffs),
        [*by, "cutoff_pct"],
        "sum(if(reached >= cutoff_pct, n_pos, 0)) AS tp",
        "sum(if(reached >= cutoff_pct, n_neg, 0)) AS fp",
        "sum(if(reached < cutoff_pct, n_pos, 0)) AS fn",
        "sum(if(reached < cutoff_pct, n_neg, 0)) AS tn",
    )
    return binary_metrics(counts)


def cutoff_sweep(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics at every cutoff in a single pass over the scores."""
    return sweep_histogram(score_histogram(scores, by), by)


def select_best_cutoff(
    sweep: DataFrame, by: Sequence[str] = (), given_pct: int = DECISION_CUTOFF
) -> DataFrame:
    """Return each group's sweep results at the ``best`` cutoff and a ``given`` one, as structs.

    The best cutoff has the highest F1, with ties broken by the lowest cutoff.
    """
    metrics_struct = (
        f"struct(cutoff_pct / 100 AS cutoff, {', '.join(COUNTS + METRICS)})"
    )
    return summarize(
        sweep,
        by,
        f"max_by({metrics_struct}, struct(f1, -cutoff_pct)) AS best",
        f"first({metrics_struct}) FILTER (WHERE cutoff_pct = {given_pct}) AS given",
    )


def build_scorecard(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's size, ``score`` and metrics at its best cutoff and at 0.5."""
    return select_best_cutoff(sweep, by).selectExpr(
        *by,
        "best.tp + best.fp + best.fn + best.tn AS n",
        f"best.f1 + {ACCURACY_WEIGHT}D * best.acc AS score",
        "best.cutoff AS thr_best",
        "best.f1 AS f1_best",
        "best.acc AS acc_best",
        *(f"given.{name} AS {name}_05" for name in METRICS),
    )


def loss_and_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the class counts, mean log loss and exact ROC AUC for each group.

    AUC is the fraction of positive-negative pairs in which the positive ranks higher, with ties
    counting half. Pairs are counted from running totals, first within narrow probability bins and
    then across bins, so a whole group is never sorted in a single task.
    """
    prob_partials = summarize(
        scores.withColumn("loss", log_loss("prob", "label")),
        [*by, "prob"],
        "count_if(label = 1) AS n_pos",
        "count_if(label = 0) AS n_neg",
        "sum(loss) AS loss",
    ).selectExpr(
        "*",
        "n_pos / 2 * n_neg AS wins",
        f"floor({_RANK_BINS_PER_OCTAVE} * log2(prob)) AS cell",
    )
    bin_partials = _merge_rank_partials(prob_partials, [*by, "cell"], order="prob")
    return _merge_rank_partials(bin_partials, by, order="cell").selectExpr(
        *by,
        "n_pos",
        "n_neg",
        "loss / (n_pos + n_neg) AS logloss",
        "try_divide(wins, double(n_pos) * n_neg) AS auc",
    )


def _confusion_counts_sql(prob_column: str, cutoff: float) -> tuple[str, ...]:
    """Return SQL for the four confusion matrix ``COUNTS``."""
    return tuple(
        f"count_if({prob_column} {operator} {cutoff!r}D AND label = {label})"
        for operator in (">=", "<")
        for label in (1, 0)
    )


def _merge_rank_partials(
    partials: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Merge ordered AUC partials, ranking each positive above the negatives of lower partials."""
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY {order} NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return summarize(
        partials.selectExpr("*", f"sum(n_neg) OVER ({window_spec}) - n_neg AS beaten"),
        by,
        "sum(wins + double(n_pos) * beaten) AS wins",
        "sum(n_pos) AS n_pos",
        "sum(n_neg) AS n_neg",
        "sum(loss) AS loss",
    )
