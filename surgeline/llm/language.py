"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod

from surgeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    matrix_to_list_array,
    run_offsets,
    segment_sums,
)
from surgeline.llm.batches import (
    SLICE_BYTES,
    append_computed_columns,
    map_partitions,
    slice_batches,
)
from surgeline.llm.frames import sample_labelled_docs, materialize, text_or_empty
from surgeline.llm.ftrl import Ftrl, SparseRows, WeightSupport, fit_temperature, softmax
from surgeline.llm.letters import lagged_symbols, letter_stream
from surgeline.llm.long_texts import is_long, split_with_overlaps

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16

_DOCUMENTS_PER_SHARD = 2000
_CALIBRATION_SHARE = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass
class LanguageModel:
    """A classifier with ``weights`` for the hashed n-grams observed in each of ``languages``."""

    languages: list[str]
    idf: np.ndarray
    support: WeightSupport
    weights: np.ndarray
    temperature: float


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = 16_000,
    epochs: int = 3,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on the documents with a non-null ``lang``.

    Document frequencies use all labelled documents; weights use at most ``max_training_rows``.
    In each epoch, shards train from the same state and the resulting states are averaged
    (McDonald, Hall and Mann, 2010). One eighth of the sample is held out to calibrate the
    temperature, then included in a final pass. Rows with a null id are ignored. If no labelled text
    contains a letter, the model has no languages.
    """
    label = col("lang").cast("string").alias("label")
    docs = docs.select("doc_id", text_or_empty().alias("text"), label).dropna()
    idf = _inverse_document_frequencies(docs)

    def extract_features(texts: pa.RecordBatch) -> dict:
        features = tf_idf(texts["text"], idf)
        return {
            name: to_list_array(getattr(features, name), features.offsets)
            for name in ("columns", "values")
        }

    sample = sample_labelled_docs(docs, docs, max_training_rows)
    schema = "columns array<int>, values array<float>"
    sample = append_computed_columns(
        sample, {"text": col("text")}, schema, extract_features
    ).drop("text")
    sample = materialize(sample.filter("size(columns) > 0"))
    label_counts = dict(sample.groupBy("label").count().collect())
    languages = sorted(label_counts)
    shards = math.ceil(sum(label_counts.values()) / _DOCUMENTS_PER_SHARD)
    labels = lit(languages).cast("array<string>")
    sample = sample.withColumn("class", array_position(labels, col("label")) - 1)
    pairs = sample.selectExpr("class", "explode(columns) AS feature").distinct()
    pairs = (
        pairs.selectExpr(f"feature * {len(languages)}L + class").toArrow()[0].to_numpy()
    )
    support = WeightSupport(np.sort(pairs), len(idf), len(languages))
    state = np.zeros((2, len(pairs)), np.float32)
    if not languages:
        return LanguageModel([], idf, support, learner.weights(state), 1.0)

    train_epoch = partial(_run_parameter_mixing_pass, learner, support, shards)
    is_holdout = pmod(F.hash("doc_id"), _CALIBRATION_SHARE) == 0
    for seed in range(epochs):
        state = train_epoch(sample.filter(~is_holdout), state, seed)
    temperature = _calibrate_temperature(
        sample.filter(is_holdout), support, learner.weights(state)
    )
    state = train_epoch(sample, state, epochs)
    return LanguageModel(languages, idf, support, learner.weights(state), temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred``, the whole text's most likely language, and its probability ``score``.

    A text that is null, empty or has no letters gets 'und' and 0, as does every text if the model
    has no languages. Ties go to the language that sorts first. Long texts are processed in chunks
    without truncation. Rows are scored independently, so duplicates get the same result and empty
    input produces empty output.
    """
    schema = "lang_pred string, score double"
    inputs = {"text": text_or_empty()}
    # A slice holds one score per row and language, so use smaller slices for many languages.
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 256)
    return append_computed_columns(
        docs, inputs, schema, partial(_identify_batch, model), slice_bytes
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of lower-case letters and word boundaries in each text."""
    if not is_long(texts):
        return _count_slice_ngrams(texts)
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    for chunk, sign in split_with_overlaps(texts, MAX_NGRAM_LENGTH - 1):
        chunk_counts = _count_slice_ngrams(chunk)
        counts[chunk_counts.columns] += sign * chunk_counts.values
    columns = np.flatnonzero(counts)
    return SparseRows(columns, counts[columns], lengths_to_offsets([len(columns)]))


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF rows, weighting each n-gram by ``(1 + log(count)) * idf``."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.columns)
    norms = np.sqrt(segment_sums(values**2, counts.offsets))
    return SparseRows(
        counts.columns,
        values / np.repeat(norms, np.diff(counts.offsets)),
        counts.offsets,
    )


def _count_slice_ngrams(texts: pa.Array) -> SparseRows:
    stream, offsets = letter_stream(texts)
    dtype = np.uint32 if len(texts) < 2 ** (32 - FEATURE_BITS) else np.uint64
    row_bits = offsets_to_parent_indices(offsets).astype(dtype) << FEATURE_BITS
    hashes = np.uint32(1)
    keys = []
    for symbols in lagged_symbols(stream, MAX_NGRAM_LENGTH):
        hashes = (symbols + (hashes ^ hashes >> 15)) * _HASH_MULTIPLIER
        keys.append(row_bits | hashes >> 32 - FEATURE_BITS)
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    row_start_keys = np.arange(len(offsets), dtype=dtype) << FEATURE_BITS
    columns = (keys & 2**FEATURE_BITS - 1).astype(np.intp)
    return SparseRows(columns, np.diff(runs), np.searchsorted(keys, row_start_keys))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram.

    Each task emits one partial count per n-gram. An extra final slot holds the document count.
    """
    size = 2**FEATURE_BITS + 1

    def count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(size, np.int64)
        for texts in slice_batches(batches):
            counts += np.bincount(count_ngrams(texts["text"]).columns, minlength=size)
            counts[-1] += len(texts)
        yield {"place": np.flatnonzero(counts), "value": counts[counts > 0]}

    counts = _sum_to_vector(
        map_partitions(
            docs.select("text"), "place int, value long", count_document_frequencies
        ),
        size,
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _run_parameter_mixing_pass(
    learner: Ftrl,
    support: WeightSupport,
    shards: int,
    sample: DataFrame,
    state: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Train each shard from ``state`` and return the average of the resulting states.

    Deltas are summed in fixed point (multiples of 2 ** -24), so the sum is order-independent.
    """
    resolution = 2.0**-24

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("class", "ascending")])
        order = np.random.default_rng(seed).permutation(
            max(len(shard), _DOCUMENTS_PER_SHARD // 4)
        )
        local_state, (batch,) = state.copy(), shard.combine_chunks().to_batches()
        classes = batch["class"].to_numpy()
        learner.learn(
            local_state, support, _to_sparse_rows(batch), classes, order % len(shard)
        )
        deltas = (local_state - state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table(
            {"place": indices, "value": (deltas[indices] / resolution).astype(np.int64)}
        )

    by_shard = sample.withColumn("shard", pmod(F.hash("doc_id", lit(seed)), shards))
    by_shard = by_shard.repartition(shards, "shard").groupBy("shard")
    deltas = _sum_to_vector(
        by_shard.applyInArrow(train_shard, "place long, value long"), state.size
    )
    return state + (deltas * resolution / shards).astype(np.float32).reshape(
        state.shape
    )


def _calibrate_temperature(
    holdout: DataFrame, support: WeightSupport, weights: np.ndarray
) -> float:
    def compute_logits(batch: pa.RecordBatch) -> dict:
        return {
            "logits": matrix_to_list_array(
                support.logits(_to_sparse_rows(batch), weights)
            )
        }

    inputs = {name: col(name) for name in ("columns", "values")}
    scored = append_computed_columns(
        holdout, inputs, "logits array<double>", compute_logits
    )
    scored = scored.select("doc_id", "class", "logits").toArrow().sort_by("doc_id")
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, support.n_classes)
    return fit_temperature(logits, scored["class"].to_numpy())


def _identify_batch(model: LanguageModel, texts: pa.RecordBatch) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    features = tf_idf(texts["text"], model.idf)
    probabilities = softmax(
        model.support.logits(features, model.weights) / model.temperature
    )
    has_letter = np.diff(features.offsets) > 0
    labels = pa.array([UNDETERMINED, *model.languages])
    return {
        "lang_pred": labels.take((probabilities.argmax(axis=1) + 1) * has_letter),
        "score": probabilities.max(axis=1) * has_letter,
    }


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    columns, values = (
        batch[name].flatten().to_numpy() for name in ("columns", "values")
    )
    return SparseRows(
        columns, values, lengths_to_offsets(batch["columns"].value_lengths().to_numpy())
    )


def _sum_to_vector(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by the index ``place`` and collect a dense vector of length ``size``."""
    sums = materialize(
        entries.groupBy("place").agg(F.sum("value").alias("value"))
    ).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)
