"""Command-line interface for training, prediction, ingestion, updates, queries and streaming."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from surgeline.options import TrainingOptions
from surgeline.plans.ingest import ingest_csv
from surgeline.plans.inputs import TrainingInputs, read_readings
from surgeline.plans.prediction import predict
from surgeline.plans.training import train_forecaster, training_report
from surgeline.plans.updates import (
    add_readings,
    merge_revisions,
    open_archive,
    open_quarantine,
)
from surgeline.queries import (
    daily,
    evaluation,
    ingest,
    labels,
    learning,
    serving,
    updates,
)
from surgeline.session import build_session
from surgeline.sources import schemas
from surgeline.sources.bundles import Bundle, load_bundle
from surgeline.sources.tables import Table
from surgeline.streaming import (
    alerts,
    forecasts,
    leaderboard,
    matrix,
    rollup,
    runner,
    series,
)

# Input file schema for each streaming job.
STREAM_SCHEMAS = {
    "daily-rollup": schemas.READINGS_SCHEMA,
    "close-days": schemas.READINGS_SCHEMA,
    "close-received-days": schemas.TABLE_SCHEMAS["reading_feed"],
    "station-baselines": schemas.READINGS_SCHEMA,
    "flood-alerts": schemas.READINGS_SCHEMA,
    "latest-forecast": schemas.READINGS_SCHEMA,
    "matrix-ingest": schemas.MATRIX_ROWS_SCHEMA,
    "request-scoring": schemas.REQUESTS_SCHEMA,
    "trial-leaderboard": schemas.TRIAL_SCORES_SCHEMA,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("surgeline").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.run(SparkSession.getActiveSession() or build_session(settings=settings), args)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``surgeline.queries``, keyed by name."""
    return {
        name: function
        for module in (ingest, daily, labels, evaluation, learning, serving, updates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, calibrate and save a forecaster. Rerun with the same output directory to resume."""
    inputs = _settings_from_args(TrainingInputs, args)
    options = _settings_from_args(TrainingOptions, args)
    if bundle := train_forecaster(
        spark, inputs, args.out_dir, options, args.trial_budget
    ):
        training_report(bundle).show(vertical=True, truncate=False)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the requests in an input directory and write id,y_prob as CSV."""
    bundle = load_bundle(spark, args.bundle)
    predict(
        spark,
        args.input_dir,
        bundle,
        args.out_dir,
        args.multiline_csv,
        args.readings_table,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV readings into a table, quarantining rows with no station or timestamp."""
    ingest_csv(spark, args.readings_csv, args.out_dir, args.multiline_csv)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a batch of CSV readings to the archive, merge revisions into it, or both."""
    if bool(args.readings_csv) != bool(args.delivery) or not (
        args.delivery or args.revisions
    ):
        raise SystemExit("update needs --readings-csv with --delivery, or --revisions")
    archive = open_archive(spark, args.out_dir)
    if args.readings_csv:
        inputs = TrainingInputs(args.readings_csv, multiline_csv=args.multiline_csv)
        add_readings(read_readings(spark, inputs, args.out_dir), args.delivery, archive)
    if args.revisions:
        revisions = spark.read.schema(schemas.REVISIONS_SCHEMA).parquet(args.revisions)
        merge_revisions(archive, revisions, open_quarantine(spark, args.out_dir))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory and show or save the result."""
    query = available_queries()[args.name]
    optional_kwargs = {
        "out_dir": args.out_dir,
        "options": _settings_from_args(TrainingOptions, args),
    }
    accepted_params = (
        optional_kwargs.keys() & inspect.signature(query).parameters.keys()
    )
    result = query(
        spark,
        args.data_dir,
        **{name: optional_kwargs[name] for name in accepted_params},
    )
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(truncate=40)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update tables from Parquet files arriving in the inbox directory."""
    stream_df = runner.read_stream(
        spark, args.inbox, STREAM_SCHEMAS[args.job], args.files_per_batch
    )
    writer = _build_stream_writer(stream_df, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        runner.run_available_now(writer)


def _build_stream_writer(
    stream_df: DataFrame, args: argparse.Namespace
) -> DataStreamWriter:
    spark = stream_df.sparkSession
    out_dir = args.out_dir

    def read_static_table(name: str) -> DataFrame:
        if not args.data_dir:
            raise SystemExit(f"{args.job} needs --data-dir, for the table {name}")
        return schemas.read_input(spark, args.data_dir, name)

    def require_bundle() -> Bundle:
        if not args.bundle:
            raise SystemExit(f"{args.job} needs --bundle")
        return load_bundle(spark, args.bundle)

    match args.job:
        case "daily-rollup":
            return rollup.upsert_daily_rollup(stream_df, out_dir)
        case "close-days":
            return rollup.close_days(
                stream_df, out_dir, timedelta(hours=args.lateness_hours)
            )
        case "close-received-days":
            lateness = timedelta(hours=args.lateness_hours)
            return rollup.close_received_days(stream_df, out_dir, lateness)
        case "station-baselines":
            return series.maintain_station_baselines(stream_df, out_dir)
        case "flood-alerts":
            return alerts.upsert_flood_alerts(
                stream_df, read_static_table("flood_thresholds"), out_dir
            )
        case "latest-forecast":
            return forecasts.upsert_latest_forecasts(
                stream_df, require_bundle(), out_dir
            )
        case "matrix-ingest":
            return matrix.upsert_forward_filled_readings(
                stream_df, read_static_table("matrix_files"), out_dir
            )
        case "request-scoring":
            table = Table(spark, f"{out_dir}/answers")
            predictions = forecasts.precompute_predictions(
                read_static_table("scoring_readings"), require_bundle(), table
            )
            return forecasts.serve_request_stream(stream_df, predictions, out_dir)
        case _:
            return leaderboard.maintain_leaderboard(stream_df, out_dir)


def _settings_from_args(settings_cls: type, args: argparse.Namespace):
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "surgeline", description="Flood forecasts for tide gauges."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    train_cmd = add_command("train", _train, inspect.getdoc(TrainingOptions))
    train_cmd.add_argument(
        "--readings-csv", help="long-format CSV file, folder or glob"
    )
    train_cmd.add_argument(
        "--matrix-dir", help="folder of matrices, used if there is no CSV"
    )
    train_cmd.add_argument(
        "--thresholds", help="Parquet threshold list, or fields of threshold files"
    )
    train_cmd.add_argument(
        "--trial-budget", type=int, help="stop after this many new trials"
    )

    predict_cmd = add_command("predict", _predict)
    predict_cmd.add_argument(
        "--input-dir", required=True, help="folder of CSV inputs or matrices"
    )
    predict_cmd.add_argument("--bundle", required=True, help="bundle folder")

    ingest_cmd = add_command("ingest", _ingest)
    ingest_cmd.add_argument(
        "--readings-csv", required=True, help="long-format CSV file, folder or glob"
    )

    update_cmd = add_command("update", _update)
    update_cmd.add_argument(
        "--readings-csv", help="long-format CSV file, folder or glob"
    )
    update_cmd.add_argument(
        "--delivery", help="a name for these readings; each name is added once"
    )
    update_cmd.add_argument(
        "--revisions", help="Parquet table of corrected and belated readings"
    )

    query_cmd = add_command("query", _query, inspect.getdoc(TrainingOptions))
    query_cmd.add_argument(
        "name", choices=available_queries(), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("--data-dir", required=True, help="folder of Parquet tables")
    query_cmd.add_argument(
        "--out-dir", help="where the query keeps the tables that it stores"
    )
    query_cmd.add_argument("--save-as", help="new Parquet folder for the result")

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=STREAM_SCHEMAS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_cmd.add_argument("--data-dir", help="folder of the tables that stand still")
    stream_cmd.add_argument(
        "--bundle", help="bundle folder, for the jobs that forecast"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream_cmd.add_argument(
        "--lateness-hours", type=float, default=48, help="for closing days"
    )

    for cmd, field in product((train_cmd, query_cmd), fields(TrainingOptions)):
        flag = f"--{field.name.replace('_', '-')}"
        cmd.add_argument(
            flag, type=field.type, default=field.default, help="default %(default)s"
        )
    for cmd in (train_cmd, predict_cmd):
        cmd.add_argument(
            "--readings-table", help="stored table of readings, used first"
        )
    for cmd in (train_cmd, predict_cmd, ingest_cmd, update_cmd):
        cmd.add_argument(
            "--multiline-csv",
            action="store_true",
            help="quoted text may hold line breaks",
        )
    for cmd in (train_cmd, predict_cmd, ingest_cmd, update_cmd, stream_cmd):
        cmd.add_argument("--out-dir", required=True, help="output folder")
    return parser
