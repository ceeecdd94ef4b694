"""Convert raw documents to token ids using the operators in ``surgeline.llm``.

Each stage reads the output of the previous one. All but the last preserve the schema, so stages
can be skipped or rerun from a saved upstream output. Extra columns pass through regardless of
their names, text is never truncated, and an empty input produces an empty output.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    row_number,
    struct,
    when,
    xxhash64,
)

from surgeline import files
from surgeline.llm import mixing
from surgeline.llm.lattice import tokenizer_path
from surgeline.llm.near_duplicates import drop_near_duplicates
from surgeline.llm.queries import (
    PIECE_MODEL,
    read_labels,
    read_repartitioned,
    read_table,
)
from surgeline.llm.repeats import remove_repeats
from surgeline.llm.sentence_pieces import PieceModel, encode_pieces
from surgeline.llm.toxicity import fit_toxicity_model, score_toxicity
from surgeline.session import build_session, create_scratch_dir, scratch_scope
from surgeline.sources.schemas import input_path
from surgeline.sources.tables import CommitLog

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Predictions depend only on the text, so duplicates get the same one. Null or empty text is kept.
    """
    model = fit_toxicity_model(docs, read_labels(spark, sf_dir, "toxic"))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .filter("predicted = 0")
        .select("original.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the lowest id.

    Duplicate rows collapse to one. Rows with null or empty text, or a null id, are never grouped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte passage, and drop documents that become blank.

    All occurrences are removed, so duplicate rows of that length are all dropped. ``n_chars`` is
    recomputed for modified rows. Other rows, including those with null or empty text, are unchanged.
    """
    cleaned = remove_repeats(_wrap_rows(docs), whole_characters=True)
    text = col("kept").cast("string")
    updated_row = col("original").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_removed") == 0
    row = when(is_unchanged, col("original")).otherwise(updated_row)
    return cleaned.filter(is_unchanged | text.rlike(r"\S")).select(inline(array(row)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to weight the sources 1, 2, 3, 1, ... by word count.

    The null source sorts last. Rows with null or empty text are dropped, and duplicate rows are
    sampled the same number of times.
    """
    docs_with_counts = mixing.with_word_counts(_wrap_rows(docs))
    mixed = mixing.mix_sources(docs_with_counts, mixing.assign_cyclic_weights(docs))
    return mixing.explode_copies(mixed).select("original.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each row as sampled SentencePiece ids, with a round-trip decoding check.

    Null or empty text yields no pieces. Duplicate rows, such as copies from source mixing, are
    sampled independently. Sampling is deterministic across runs.
    """
    copy_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(
        "lang", "source"
    )
    copy_number = row_number().over(copy_window).alias("copy")
    docs = docs.select("doc_id", "text", "lang", "source", copy_number)
    model = PieceModel(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(docs, model, key=("doc_id", "copy"))
    return encoded.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "round_trips"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, saving each output as the next stage's input.

    A stage's output is committed to ``out_dir`` only once complete. Completed stages are skipped,
    so an interrupted run resumes where it stopped. If the documents or labels have changed, all
    stages rerun and their previous outputs move to a ``_superseded`` directory.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir)
    input_digest = files.digest(
        spark, input_path(sf_dir, "documents"), input_path(sf_dir, "labels")
    )
    commit_log = CommitLog(spark, f"{out_dir}/_progress")
    progress = commit_log.latest()
    if progress.get("inputs") != input_digest:
        if progress:
            log.warning(
                "The inputs changed since the last run in %s; starting anew", out_dir
            )
        progress = commit_log.add(progress, inputs=input_digest, finished=0)
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, 1):
        path = f"{out_dir}/{stage_name}.parquet"
        if stage_number > progress["finished"] or not files.exists(spark, path):
            staging_path = f"{path}.{uuid.uuid4().hex}.draft"
            with scratch_scope(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(staging_path)
            files.replace_with_backup(spark, staging_path, path)
            progress = commit_log.add(progress, finished=stage_number)
        docs = read_repartitioned(spark, path)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus the full row as a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", "source", struct("*").alias("original"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of documents and labels"
    )
    parser.add_argument(
        "--out-dir", required=True, help="folder for the result of every stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
