"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é",
    "\x00",
    "ǅ İ ß ﬁ",
    "a b c",
    "日本語 🙂",
    "▁ <s>",
]
_SYLLABLES = ["ba", "ne", "ti", "ko", "ru", "sa", "me", "lo", "vi", "du", "pha", "ster"]


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(fields))
    return spark.createDataFrame(table, fields).coalesce(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns with the given names, plus one with a dot in its name."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "a.b")))


def words(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, n_words, syllables))


def sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect rows sorted by ID, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))
