"""A live trial leaderboard built from a hyperparameter search's stream of validation scores."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from surgeline.operators.grouping import summarize
from surgeline.operators.metrics import (
    score_histogram,
    build_scorecard,
    sweep_histogram,
)
from surgeline.operators.skew import split_by_possible_match
from surgeline.operators.trials import (
    SCORE_KEY,
    TRIAL_KEY,
    deduplicate_scores,
    rank_trials,
)
from surgeline.session import materialize
from surgeline.sources.tables import Table
from surgeline.streaming.runner import (
    append_idempotent,
    foreach_batch_writer,
    is_batch_pending,
)

_SERIES_KEY = [*TRIAL_KEY, "station"]


def maintain_leaderboard(scores_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Overwrite the ``leaderboard`` table with the trial ranking after each micro-batch.

    Duplicates can arrive arbitrarily late, so deduplication needs the full score history. That is
    too large for the state store, so it is kept in the ``counted`` table. Ranking reads only the
    ``histograms`` table, which has about 100 rows per trial. Replaying a batch is idempotent.
    """
    scores_table, histograms_table, leaderboard_table = (
        Table(scores_df.sparkSession, f"{out_dir}/{name}")
        for name in ("counted", "histograms", "leaderboard")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            scores_table, _filter_new_scores(batch_df, scores_table), batch_id
        )
        if is_batch_pending(histograms_table, batch_id):
            bins_df = score_histogram(
                scores_table.read().filter(f"batch_id = {batch_id}"), TRIAL_KEY
            )
            if histograms_table.exists():
                sum_exprs = "sum(n_pos) AS n_pos", "sum(n_neg) AS n_neg"
                bins_df = summarize(
                    bins_df.union(histograms_table.read()),
                    [*TRIAL_KEY, "reached"],
                    *sum_exprs,
                )
            histograms_table.replace(bins_df, batch_id=batch_id)
        ranked_df = rank_trials(
            build_scorecard(
                sweep_histogram(histograms_table.read(), TRIAL_KEY), TRIAL_KEY
            )
        )
        leaderboard_table.replace(
            ranked_df.selectExpr(
                *TRIAL_KEY, "model_no + 1 AS place", "n", "score", "thr_best", "f1_best"
            )
        )

    return foreach_batch_writer(
        scores_df.select(*SCORE_KEY, "label", "prob"), out_dir, "append", process_batch
    )


def _filter_new_scores(batch_df: DataFrame, scores_table: Table) -> DataFrame:
    """Deduplicate a batch and drop scores that are already stored.

    Stored scores are shuffled only for the trials and stations in the batch.
    """
    incoming_df = deduplicate_scores(batch_df)
    if not scores_table.exists():
        return incoming_df
    series_keys_df = materialize(batch_df.select(_SERIES_KEY).distinct())
    existing_df, _ = split_by_possible_match(
        scores_table.read().select(SCORE_KEY),
        series_keys_df,
        series_keys_df.count(),
        _SERIES_KEY,
    )
    join_conditions = [
        incoming_df[name].eqNullSafe(existing_df[name]) for name in SCORE_KEY
    ]
    return incoming_df.join(existing_df, join_conditions, "left_anti")
