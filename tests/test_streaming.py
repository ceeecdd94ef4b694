"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replays."""

from collections.abc import Callable, Iterable
from datetime import timedelta

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from surgeline import cli
from surgeline.operators.readings import DAY_KEY
from surgeline.queries import (
    daily_sql,
    evaluation_sql,
    ingest_sql,
    labels_sql,
    serving_sql,
)
from surgeline.sources import schemas
from surgeline.sources.bundles import load_latest_bundle, save_bundle
from surgeline.sources.tables import CommitLog, Table
from surgeline.streaming import matrix, rollup, rollup_sql, series
from surgeline.streaming.runner import run_available_now, read_stream
from tests.builders import (
    arrow_table,
    time_at,
    day,
    create_df,
    sorted_tuples,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.test_witnesses import expected_closed_days


@pytest.fixture
def follow(awkward_dir, tmp_path, monkeypatch) -> Callable:
    """Run a streaming job once per batch, injecting one failure after ``crash_after`` commits."""

    def run_job(
        job: str, batches: Iterable[pa.Table], *flags: str, crash_after: int = 0
    ) -> None:
        inbox = tmp_path / "inbox"
        commits = []
        original_add = CommitLog.add

        def add_and_maybe_crash(*args, **kwargs):
            commits.append(original_add(*args, **kwargs))
            if len(commits) == crash_after:
                raise ConnectionError("crashed on purpose")
            return commits[-1]

        monkeypatch.setattr(CommitLog, "add", add_and_maybe_crash)
        inbox.mkdir()
        dir_flags = [
            "--inbox",
            str(inbox),
            "--out-dir",
            str(tmp_path),
            "--data-dir",
            awkward_dir,
        ]
        for batch_index, batch in enumerate(batches):
            pq.write_table(batch, inbox / f"{batch_index}.parquet")
            try:
                cli.main(["stream", job, *dir_flags, *flags])
            except StreamingQueryException as error:
                assert "crashed on purpose" in str(error)
                cli.main(["stream", job, *dir_flags, *flags])
        assert len(commits) >= crash_after

    return run_job


@pytest.fixture
def halves(awkward_dir) -> Callable:
    """Split an input table, whose rows are in random order, into two batches."""

    def split_table(name: str) -> list[pa.Table]:
        table = pq.read_table(schemas.input_path(awkward_dir, name))
        return [table[: len(table) // 2], table[len(table) // 2 :]]

    return split_table


@pytest.fixture
def output(spark, tmp_path) -> Callable:
    return lambda name: Table(spark, f"{tmp_path}/{name}").read()


@pytest.fixture
def bundle_flags(spark, awkward_dir, tmp_path) -> list[str]:
    save_bundle(load_latest_bundle(spark, awkward_dir), f"{tmp_path}/bundle")
    return ["--bundle", f"{tmp_path}/bundle"]


def make_readings_table(*rows: tuple) -> pa.Table:
    """Build an Arrow table of readings from (station, day, hour, level) tuples."""
    records = [
        (time_at(days, hour), name, 1.0, 2.0, level) for name, days, hour, level in rows
    ]
    return arrow_table(schemas.READINGS_SCHEMA, records)


def test_daily_rollup_counts_each_reading_once(follow, halves, output, awkward_dir):
    follow("daily-rollup", halves("gauge_readings"), crash_after=2)
    days = output("days")
    assert_same_rows(
        days.drop("n_levels").toArrow(), run_sql(daily_sql.DAILY_ROLLUP, awkward_dir)
    )
    levels = run_sql(ingest_sql.valid_readings_sql("gauge_readings"), awkward_dir)[
        "sea_level"
    ].drop_null()
    assert days.groupBy().sum("n_levels").first()[0] == len(levels)


def test_late_readings_update_existing_alert(follow, output):
    unlisted = [("PIER", 0, 5, 9.0), ("007", 0, 5, 9.0)]
    first_batch = make_readings_table(
        ("Pier", 0, 5, 1.5), ("Pier", 0, 6, 1.35), ("Pier", 1, 0, None), *unlisted
    )
    late_batch = make_readings_table(
        ("Pier", 0, 5, 1.5), ("Pier", 0, 5, 2.0), ("Pier", 0, 1, 1.4)
    )
    follow("flood-alerts", [first_batch, late_batch], crash_after=2)
    assert sorted_tuples(output("alerts")) == [
        ("Pier", day(0), 1.35, time_at(0, 1), time_at(0, 5), 2, 2.0)
    ]


def test_alerts_match_flood_days_of_listed_stations(
    follow, halves, output, awkward_dir
):
    follow("flood-alerts", halves("gauge_readings"))
    expected_sql = f"""
        SELECT station_name, date, sea_level_max AS peak_level
        FROM ({labels_sql.build_flood_flags_sql("gauge_readings")}) WHERE flood = 1 AND source = 'official'"""
    alerts = output("alerts").select(*DAY_KEY, "peak_level")
    assert_same_rows(alerts.toArrow(), run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize("crash_after", [2, 4, 5, 6, 7])
def test_matrix_levels_are_forward_filled_across_batches(
    follow, halves, output, awkward_dir, crash_after
):
    follow("matrix-ingest", halves("matrix_rows"), crash_after=crash_after)
    cells = run_sql(
        f"{ingest_sql.MATRIX_READINGS} ORDER BY time, sea_level", awkward_dir
    )
    latest, expected = {}, {}
    for cell in cells.to_pylist():
        name, time = cell["station_name"], cell["time"]
        if cell["sea_level"] is not None:
            latest[name] = (cell["sea_level"], time)
        expected[name, time] = latest.get(name, (None, None))
    actual = sorted_tuples(output("readings").drop("date"))
    assert actual == sorted(key + value for key, value in expected.items())


def test_matrix_partition_count_scales_with_batch_size(spark, monkeypatch):
    monkeypatch.setattr(matrix, "READINGS_PER_TASK", 20)
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    files = create_df(
        spark, schemas.TABLE_SCHEMAS["matrix_files"], [(1, ["A", "B"], [], [])]
    )
    matrix_rows = [(1, 739_252.0 + n, [n, None]) for n in range(10 * n_tasks)]
    cells = matrix._cells(
        files, create_df(spark, schemas.MATRIX_ROWS_SCHEMA, matrix_rows)
    )
    observations = matrix._aggregate_observations(cells).selectExpr(
        "*", "false AS is_stored"
    )
    days = observations.selectExpr(
        *DAY_KEY, "struct(time AS observed_time, -1D AS sea_level) AS opening"
    )
    filled = matrix._compute_changed_readings(days, observations, 20 * n_tasks)
    assert cells.rdd.getNumPartitions() == filled.rdd.getNumPartitions() == n_tasks
    assert sorted_tuples(filled, "sea_level") == [(-1,)] * len(matrix_rows) + [
        (n,) for n in range(len(matrix_rows))
    ]


@pytest.mark.parametrize("pace", [1, 50])
def test_late_matrix_row_updates_forward_fill_on_later_days(
    follow, output, tmp_path, pace
):
    write_table(tmp_path, "matrix_files", [(1, ["A"], [], [])])
    batch_rows = [
        [(0, None), (2, 1.0), (9, None), (20, None), (30, 4.0), (31, None)],
        [],
        [(5, 2.0)],
    ]
    batch_rows.append([(25, None)])
    batches = [
        arrow_table(
            schemas.MATRIX_ROWS_SCHEMA,
            [(1, 739_252.0 + pace * n, [level]) for n, level in rows],
        )
        for rows in batch_rows
    ]
    follow("matrix-ingest", batches, "--data-dir", str(tmp_path))
    levels = [
        level for _, level in sorted_tuples(output("readings"), "time", "sea_level")
    ]
    assert levels == [None, 1.0, 2.0, 2.0, 2.0, 2.0, 4.0, 4.0]


@pytest.mark.parametrize("crash_after", [6, 7])
def test_latest_forecast_uses_most_recent_days(
    follow, halves, output, awkward_dir, bundle_flags, crash_after
):
    follow(
        "latest-forecast",
        halves("scoring_readings"),
        *bundle_flags,
        crash_after=crash_after,
    )
    expected_sql = f"""
        SELECT station_name, dates[5] AS hist_start, dates[1] AS hist_end, y_prob
        FROM (SELECT station_name, list(date ORDER BY date DESC) AS dates
              FROM ({daily_sql.daily_rollup_sql("scoring_readings")}) GROUP BY station_name)
        LEFT JOIN ({serving_sql.build_forecasts_sql("scoring_readings")})
            ON station = station_name AND hist_start::DATE = dates[5]"""
    assert_same_rows(output("forecasts").toArrow(), run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize("job", ["latest-forecast", "matrix-ingest"])
def test_rows_scanned_per_batch_do_not_grow_with_history(
    follow, bundle_flags, tmp_path, monkeypatch, job
):
    write_table(tmp_path, "matrix_files", [(1, list("ABC"), [], [])])
    rows_read, original_scan = [], Table._scan

    def scan_spy(table, entry, pieces):
        rows_read[-1] += sum(
            ds.dataset(f"{table.path}/{piece}").count_rows() for piece in pieces
        )
        return original_scan(table, entry, pieces)

    def generate_batches():
        for days in (range(25), [25], range(26, 400), [400]):
            rows_read.append(0)
            if job == "matrix-ingest":
                yield arrow_table(
                    schemas.MATRIX_ROWS_SCHEMA,
                    [(1, 739_252 + n, [n] * 3) for n in days],
                )
            else:
                yield make_readings_table(
                    *((name, n, 0, n % 5) for name in "ABC" for n in days)
                )

    monkeypatch.setattr(Table, "_scan", scan_spy)
    follow(job, generate_batches(), *bundle_flags, "--data-dir", str(tmp_path))
    assert rows_read[3] == rows_read[1] < 3 * 10


def test_streaming_baselines_match_batch_query(
    spark, follow, halves, awkward_dir, tmp_path
):
    follow("station-baselines", halves("gauge_readings"), crash_after=5)
    baselines = series.read_current_baselines(spark, str(tmp_path))
    assert_same_rows(
        baselines.toArrow(), run_sql(daily_sql.STATION_BASELINES, awkward_dir)
    )


def test_each_request_is_scored_exactly_once(
    spark, follow, halves, awkward_dir, bundle_flags, tmp_path
):
    follow("request-scoring", halves("forecast_requests"), *bundle_flags)
    expected_sql = f"""
        SELECT id, status, y_prob FROM ({serving_sql.REQUEST_STATUS})
        JOIN ({serving_sql.build_predictions_sql("scoring_readings")}) USING (id)"""
    predictions = spark.read.parquet(f"{tmp_path}/predictions")
    assert_same_rows(predictions.toArrow(), run_sql(expected_sql, awkward_dir))


def test_leaderboard_deduplicates_scores(follow, halves, output, awkward_dir):
    follow("trial-leaderboard", halves("trial_scores"), crash_after=2)
    expected_sql = f"""
        SELECT trial_id, model_no + 1 AS place, n, score, thr_best, f1_best
        FROM ({evaluation_sql.RANKED_TRIALS})"""
    assert_same_rows(
        output("leaderboard").toArrow(), run_sql(expected_sql, awkward_dir)
    )


def test_leaderboard_deduplicates_across_batches_without_state_store(
    follow, output, tmp_path
):
    rows = [(1, "A", str(day(n)), n % 2, n / 10) for n in range(6)]
    batches = [
        arrow_table(schemas.TABLE_SCHEMAS["trial_scores"], batch_rows)
        for batch_rows in (rows[:4], rows * 2)
    ]
    follow("trial-leaderboard", batches, crash_after=4)
    assert sorted_tuples(output("leaderboard"), "trial_id", "n") == [(1, 6)]
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("crash_after", [3, 5, 6, 7, 8])
def test_day_closes_once_and_late_readings_become_revisions(
    spark, follow, tmp_path, crash_after
):
    first_batch = make_readings_table(
        ("A", 0, 1, 1.0), ("A", 0, 2, 3.0), ("A", 1, 6, 5.0), ("A", 1, 7, 6.0)
    )
    second_batch = make_readings_table(
        ("A", 0, 3, 9.0), ("A", 0, 4, 8.0), ("A", 1, 8, 7.0), ("B", 0, 3, 8.0)
    )
    follow(
        "close-days",
        [first_batch, second_batch],
        "--lateness-hours",
        "6",
        crash_after=crash_after,
    )
    ledger = rollup.day_ledger(spark, str(tmp_path))
    assert sorted_tuples(
        ledger, *DAY_KEY, "status", "sea_level", "n_readings", "n_late"
    ) == [
        ("A", day(0), "closed", 2.0, 2, 2),
        ("A", day(1), "open", 6.0, 3, 0),
        ("B", day(0), "open", 8.0, 1, 0),
    ]
    assert sorted_tuples(rollup.late_revisions(spark, str(tmp_path), first_id=10)) == [
        (10, time_at(0, 3), "A", 1.0, 2.0, 9.0),
        (11, time_at(0, 4), "A", 1.0, 2.0, 8.0),
    ]


def test_close_days_tolerates_clock_skew_and_idle_station(spark, follow, tmp_path):
    def make_half_day_batch(batch_index: int, *extra_rows: tuple) -> pa.Table:
        on_time_rows = (
            (name, 0, 12 * batch_index + hour, hour)
            for name in "ABC"
            for hour in (1, 3)
        )
        return make_readings_table(*on_time_rows, *extra_rows)

    anomalous_rows = [("B", 27_500, 0, 9.0), ("A", 9, 0, 9.0), ("Silent", 0, 1, 2.0)]
    batches = [
        make_half_day_batch(0, *anomalous_rows),
        *map(make_half_day_batch, range(1, 5)),
    ]
    follow("close-days", batches, "--lateness-hours", "0")
    ledger = rollup.day_ledger(spark, str(tmp_path))
    assert sorted_tuples(
        ledger.filter("status = 'closed'"), *DAY_KEY, "sea_level", "n_readings"
    ) == [
        *((name, day(offset), 2.0, 4) for name in "ABC" for offset in (0, 1)),
        ("Silent", day(0), 2.0, 1),
    ]
    assert ledger.selectExpr("sum(n_readings)", "sum(n_late)").first() == (33, 0)


@pytest.mark.parametrize(("names", "n_due"), [("A", 4), ("ABCD", 20)])
@pytest.mark.parametrize("singly", [True, False])
def test_closed_days_are_independent_of_batching(follow, output, names, n_due, singly):
    batches = [
        make_readings_table(*((name, days, 12, 1.0) for name in names))
        for days in range(0, 14, 2)
    ]
    follow("close-days", batches if singly else [pa.concat_tables(batches)])
    events = [(name, time_at(days, 12)) for name in names for days in range(0, 14, 2)]
    assert sorted_tuples(output("closed"), *DAY_KEY) == expected_closed_days(
        events, timedelta(days=2)
    )
    assert (output("closed").count(), output("open").count()) == (
        n_due,
        len(events) - n_due,
    )


@pytest.mark.parametrize("n_batches", [1, 3])
def test_closing_by_arrival_time_is_independent_of_batching(
    spark, follow, awkward_dir, tmp_path, n_batches
):
    feed = pq.read_table(schemas.input_path(awkward_dir, "reading_feed")).sort_by(
        "received_at"
    )
    batch_size = len(feed) // n_batches + 1
    batches = [
        feed[start : start + batch_size] for start in range(0, len(feed), batch_size)
    ]
    follow("close-received-days", batches, crash_after=2 * n_batches - 1)
    ledger = rollup.day_ledger(spark, str(tmp_path))
    assert_same_rows(
        ledger.toArrow(), run_sql(rollup_sql.RECEIVED_DAY_LEDGER, awkward_dir)
    )
    assert {("closed",), ("missed",)} <= set(sorted_tuples(ledger, "status"))


def test_batch_without_valid_readings_closes_no_days(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_readings_table((None, 9, 0, 1.0)), tmp_path / "inbox" / "nameless.parquet"
    )
    stream_df = read_stream(
        spark, f"{tmp_path}/inbox", schemas.READINGS_SCHEMA, files_per_batch=1
    )
    run_available_now(rollup.close_days(stream_df, str(tmp_path), timedelta(0)))
    assert rollup.day_ledger(spark, str(tmp_path)).isEmpty()
