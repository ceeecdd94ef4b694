"""Tests for CSV and threshold ingestion, ordered export and row numbering."""

import gzip
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from surgeline import files
from surgeline.operators.ordering import add_row_numbers
from surgeline.plans import ingest
from surgeline.queries.ingest_sql import ORDERED_SERIES, valid_readings_sql
from surgeline.sources.schemas import READINGS_SCHEMA, input_path, read_input
from surgeline.sources.tables import Table
from tests.builders import time_at, column, sorted_tuples
from tests.comparison import run_sql

HEADER = "time,station_name,latitude,longitude,sea_level"


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_threshold_ingest_reports_station_count_per_file(spark, awkward_dir, tmp_path):
    fields_df = read_input(spark, awkward_dir, "threshold_fields")
    thresholds_df = ingest.ingest_thresholds(fields_df, str(tmp_path))
    assert sorted_tuples(thresholds_df.filter("file_id = 0").drop("file_id")) == [
        ("", None, "SNAME", "thr"),
        ("A", None, "SNAME", "thr"),
        ("B", 5.0, "SNAME", "thr"),
    ]
    report_df = Table(spark, f"{tmp_path}/stations_per_file").read()
    assert sorted_tuples(report_df) == list(enumerate([3, 4, 0, 2, 2, 2, 0, 0]))


def test_quarantined_row_records_source_file_and_raw_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text(f"{HEADER}\n31/02/2024,A,1,2,3\n")
    assert ingest.ingest_csv(spark, f"{tmp_path}/in.csv", str(tmp_path)).isEmpty()
    source_file, raw_fields = (
        Table(spark, f"{tmp_path}/quarantine").read().first().origin
    )
    assert source_file.endswith("in.csv") and raw_fields == [
        "31/02/2024",
        "A",
        "1",
        "2",
        "3",
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("per_folder", [ingest.FILES_PER_FOLDER, 3])
def test_exported_file_names_sort_in_row_order(
    spark, awkward_dir, tmp_path, monkeypatch, per_folder
):
    monkeypatch.setattr(ingest, "FILES_PER_FOLDER", per_folder)
    readings_df = read_input(spark, awkward_dir, "gauge_readings")
    assert (
        ingest.export_ordered_series(readings_df, f"{tmp_path}/out").columns[0]
        == "position"
    )
    output_files = sorted(tmp_path.glob("out/**/*.parquet"))
    assert len(output_files) > 1
    exported = pa.concat_tables(pq.ParquetFile(file).read() for file in output_files)
    assert (
        exported.to_pylist()
        == run_sql(f"{ORDERED_SERIES} ORDER BY 1", awkward_dir).to_pylist()
    )


def test_row_numbering_avoids_partition_skew_on_duplicate_keys(spark, many_partitions):
    duplicates_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "string(id DIV 8000) AS name"
    )
    numbered_df = add_row_numbers(duplicates_df, ["name"], "position", start=1)
    assert sorted_tuples(numbered_df, "position") == [
        (position,) for position in range(1, 8001)
    ]
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 3000
