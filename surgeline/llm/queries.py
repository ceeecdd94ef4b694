"""Queries that run each corpus operator with standard settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, crc32, sha2, size

from surgeline import files
from surgeline.llm import jaccard_join, mixing, near_duplicates, neighbours, warc
from surgeline.llm.collocations import mine_collocations, top_collocations
from surgeline.llm.filter_audit import (
    COMMON_FILTER_FLAGS,
    audit_filters,
    flag_filter_failures,
)
from surgeline.llm.frames import materialize
from surgeline.llm.language import fit_language_model, identify_language
from surgeline.llm.lattice import tokenizer_path
from surgeline.llm.quality import BASE_COUNTS, fit_quality_model, score_quality
from surgeline.llm.repeats import remove_repeats
from surgeline.llm.sentence_pieces import PieceModel, encode_pieces
from surgeline.llm.token_counts import PrefixTokenCounter, count_tokens
from surgeline.llm.toxicity import fit_toxicity_model, score_toxicity
from surgeline.session import create_scratch_dir
from surgeline.sources.schemas import input_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

_ID_COLUMNS = {"documents": "doc_id", "embeddings": "vec_id", "pages": "page_id"}
# Tables below this size may have too few input splits to use every core, and are cheap to shuffle.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``pages`` from a data directory."""
    return read_repartitioned(
        spark, input_path(data_dir, table_name), _ID_COLUMNS[table_name]
    )


def read_repartitioned(
    spark: SparkSession, path: str, partition_key: str = "doc_id"
) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is small."""
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if files.size_in_bytes(spark, path) > num_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, partition_key)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    labels_df = spark.read.parquet(input_path(data_dir, "labels"))
    return labels_df.select("doc_id", col(label_col).cast("int").alias("label"))


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and flag whether it round-trips."""
    model = PieceModel(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(read_table(spark, data_dir), model)
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "round_trips")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    docs = read_table(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_labels(spark, data_dir, "quality"))
    )
    return scored.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "quality_score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, weighting sources 1, 2, 3, 1, ... in name order."""
    docs = mixing.with_word_counts(read_table(spark, data_dir))
    docs = materialize(docs.select("doc_id", "source", "size"))
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their 4-word shingles."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=4
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and read back each record's metadata."""
    archive_dir = out_dir or create_scratch_dir(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, payloads=False).drop("url", "file")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and find its longest prefix that fits a 2,048-token context."""
    counter = PrefixTokenCounter(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir), counter)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", _fold_id(4) == 2)
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without labels for the 20% marked ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return counts and a hash of each remaining text."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 4 words occurring at least 30 times."""
    return top_collocations(mine_collocations(read_table(spark, data_dir)), limit=2000)


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity of their 4-word shingles."""
    return jaccard_join.similarity_classes(
        read_table(spark, data_dir), shingle_words=4, percent=85
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, good and toxic documents removed per language by each order of five filters."""
    docs = flag_filter_failures(read_table(spark, data_dir), "lang")
    labels = spark.read.parquet(input_path(data_dir, "labels")).groupBy("doc_id")
    labels = labels.agg(
        *(bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    return audit_filters(
        docs.join(labels, "doc_id", "left"),
        failures=dict(zip("ABCDE", map(col, COMMON_FILTER_FLAGS))),
        part=col("lang"),
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
