"""Parquet writer settings for the large readings and feature vector tables."""

from pyspark.sql import DataFrame, DataFrameWriter


def compact_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured to reduce Parquet file size.

    Timestamps use delta encoding because their intervals barely vary, whereas a dictionary would
    have to store every value. Dictionary encoding is also disabled for vectors, so that compression
    can exploit the overlap between consecutive history windows.
    """
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    vector_cols = [
        f"{name}.list.element" for name, dtype in df.dtypes if dtype == "array<float>"
    ]
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name in timestamp_cols + vector_cols
    }
    return df.write.options(compression="zstd", **options).option(
        "parquet.writer.version", "v2"
    )
