"""Integration tests that run the queries on the full tables in a data directory."""

import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from surgeline.llm import queries, queries_sql
from surgeline.llm.__main__ import main
from tests.builders import reference_auc
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import sorted_by_id
from tests.llm.test_neighbours import collect_neighbours, brute_force_neighbours
from tests.llm.test_quality import base_counts

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
    queries.similarity_classes: queries_sql.SIMILARITY_CLASSES,
    queries.filter_interactions: queries_sql.FILTER_INTERACTIONS,
}


@pytest.fixture(scope="module")
def beside_documents(spark, medium_dir):
    """Return a helper that runs a query and pairs each result row with its document and labels."""
    table = run_sql(
        "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id", medium_dir
    )
    return lambda query: list(
        zip(sorted_by_id(query(spark, medium_dir)), table.to_pylist(), strict=True)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir).toArrow(), run_sql(SQL_BY_QUERY[query], small_dir)
    )


def test_cli_writes_archive_and_query_result(spark, small_dir, tmp_path):
    dir_args = ["--data-dir", small_dir, "--out-dir", f"{tmp_path}/warc"]
    main(["archived_pages", *dir_args, "--save-as", f"{tmp_path}/records"])
    manifest_total = (
        spark.read.parquet(f"{tmp_path}/warc/manifest")
        .groupBy()
        .sum("n_records")
        .first()[0]
    )
    assert spark.read.parquet(f"{tmp_path}/records").count() == manifest_total > 0


def test_sentencepiece_decodes_every_sampled_segmentation(beside_documents, piece_path):
    processor = SentencePieceProcessor(model_file=piece_path)
    for row, doc in beside_documents(queries.sampled_pieces):
        assert row.round_trips and processor.decode(row.piece_ids) == doc["text"]


def test_token_counts_match_reference_tokenizer(beside_documents, word_path):
    tokenizer = Tokenizer.from_file(word_path)
    for row, doc in beside_documents(queries.token_counts):
        count = len(tokenizer.encode(doc["text"], add_special_tokens=False))
        assert row[1:4] == (len(doc["text"].encode()), count, count > 2048)


def test_quality_verdicts_match_rules_and_labels(beside_documents):
    pairs = beside_documents(queries.quality_verdicts)
    assert all(row[1:6] == base_counts(doc["text"]) for row, doc in pairs)
    predictions = [
        (row.kept, doc["quality"]) for row, doc in pairs if not row.base_failed
    ]
    assert (
        np.mean([pred == label for pred, label in predictions if label is not None])
        > 0.98
    )


def test_source_mix_approximately_preserves_total_word_count(beside_documents):
    pairs = beside_documents(queries.source_mix)
    assert all(
        row.size == base_counts(doc["text"])[0] >= row.taken / 3 for row, doc in pairs
    )
    total = sum(row.size for row, _ in pairs)
    assert sum(
        {doc["source"]: row.target for row, doc in pairs}.values()
    ) == pytest.approx(total)
    assert sum(row.taken for row, _ in pairs) == pytest.approx(total, rel=0.02)


def test_language_accuracy_on_held_out_documents(beside_documents):
    pairs = beside_documents(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )


def test_toxicity_auc_on_held_out_documents(beside_documents):
    pairs = beside_documents(queries.toxicity_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row, _ in pairs
    )
    assert (
        reference_auc((doc["toxic"], row.score) for row, doc in pairs if row.held_out)
        > 0.9
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_dir):
    table = run_sql("FROM embeddings ORDER BY vec_id", medium_dir)
    vectors = np.array(table["embedding"].to_pylist())
    actual = collect_neighbours(queries.nearest_neighbours(spark, medium_dir))
    assert sorted(actual) == list(range(0, len(vectors), 20))
    correct_counts = [
        len({*hits} & {*brute_force_neighbours(vectors, query, 20)})
        for query, hits in actual.items()
    ]
    assert np.mean(correct_counts) >= 18
