"""End-to-end tests on a synthetic corpus with known insults, duplicates and repeated passages."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import create_df, random_text, with_conflicting_columns
from tests.llm.test_toxicity import INSULTS, random_text_with_insults

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "original",
    "score",
    "predicted",
    "kept",
    "size",
    "copies",
    "copy",
    "match",
    "result",
)
TOXIC = set(range(0, 200, 5))
COPIES = {201, 202}
QUOTING = {203, 204}
ECHO = 205


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    sizes = [rng.randint(40, 200) for _ in range(201)]
    texts = [
        random_text_with_insults(rng, n, INSULTS) if i in TOXIC else random_text(rng, n)
        for i, n in enumerate(sizes)
    ]
    passage = random_text(rng, 60)
    quoting_texts = [
        f"{random_text(rng, 80)}{sep}{passage}{sep}{random_text(rng, 80)}"
        for sep in "éè"
    ]
    edge_cases = [None, "", " ", random_text(rng, 100_000)]
    return [
        *texts,
        texts[200],
        f"{texts[200]} end",
        *quoting_texts,
        "echo " * 200,
        *edge_cases,
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    """Return a data directory with the input tables and the pipeline output under ``out``."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    sources = ["a", "b", None]
    rows = [
        (i, text, None, sources[i % 3], len(text or "")) for i, text in enumerate(texts)
    ]
    rows += [rows[1], (None, "a row without an id", None, None, 19)]
    with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in range(160)]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    corpus_pipeline.run(spark, path, f"{path}/out")
    return path


@pytest.fixture(scope="module")
def after(spark, folder):
    return lambda stage: spark.read.parquet(f"{folder}/out/{stage}.parquet").collect()


def test_each_filter_drops_exactly_the_expected_documents(after, texts):
    remaining_ids = Counter([*range(len(texts)), 1, None])
    drops_by_stage = {
        "toxicity": TOXIC,
        "near_duplicates": {1, *COPIES},
        "repeated_passages": {ECHO},
    }
    for stage, dropped_ids in drops_by_stage.items():
        remaining_ids -= Counter(dropped_ids)
        assert Counter(row.doc_id for row in after(stage)) == remaining_ids


def test_removes_only_the_shared_passage(after, texts):
    for row in after("repeated_passages"):
        expected = row.text if row.doc_id is None else texts[row.doc_id]
        if row.doc_id in QUOTING:
            sep = "é" if "é" in expected else "è"
            expected = sep.join(expected.split(sep)[::2])
        assert (row.text, row.n_chars) == (expected, len(expected or ""))


def test_stages_preserve_input_columns(spark, folder, after):
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            list(row.asDict()) == columns and {*row[5:]} == {"mine"}
            for row in after(stage)
        )


def test_encoded_output_decodes_to_source_mix(after, piece_path):
    processor = SentencePieceProcessor(model_file=piece_path)
    mixed = Counter((row.doc_id, row.text) for row in after("source_mix"))
    assert len(mixed) < min(mixed.total(), len(after("repeated_passages")))
    encoded = after("sentence_pieces")
    assert (
        Counter((row.doc_id, processor.decode(row.piece_ids)) for row in encoded)
        == mixed
    )


def test_rerun_skips_completed_stages(spark, folder, after, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == len(
        after("source_mix")
    )


def test_changed_input_invalidates_stage_outputs_even_after_a_crash(
    spark, tmp_path, monkeypatch
):
    def identity_stage(_spark, docs, _data_dir):
        return docs

    def failing_stage(*_):
        raise ConnectionError

    def run_pipeline(first, second) -> int:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first), ("second", second)]
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()

    append_writer = spark.range(1).toDF("doc_id").write.mode("append")
    for name in ("documents", "labels"):
        append_writer.parquet(f"{tmp_path}/{name}.parquet")
    assert run_pipeline(identity_stage, identity_stage) == 1
    append_writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ConnectionError):
        run_pipeline(identity_stage, failing_stage)
    assert run_pipeline(failing_stage, identity_stage) == 2


def test_all_stages_handle_empty_corpus(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{folder}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
