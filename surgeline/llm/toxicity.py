"""Toxicity scoring for deobfuscated text.

Training selects words and word prefixes that are far more frequent in toxic documents. A text is
scored by the peak density of these terms in a sliding window, so an isolated match does not flag
it and surrounding clean text cannot dilute a toxic passage.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode

from surgeline.llm.arrays import GOLDEN_GAMMA, is_run_start, matrix_to_list_array, mix64
from surgeline.llm.batches import append_computed_columns, map_slices, columns_to_numpy
from surgeline.llm.boosted_trees import sigmoid
from surgeline.llm.deobfuscation import CharacterModel, fit_character_model
from surgeline.llm.frames import sample_labelled_docs, materialize, text_or_empty
from surgeline.llm.letters import letter_stream
from surgeline.llm.long_texts import is_long, pieces
from surgeline.llm.sketches import compute_similarity_sketches
from surgeline.llm.words import hash_shingles

# A term is a word prefix of one of these lengths. The trailing word boundary counts as a symbol.
TERM_LENGTHS = range(3, 10)
WINDOW_WORDS = 256
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a term to be selected.
MIN_ENRICHMENT = 8.0
MIN_SIGNIFICANCE = 7.0

_MAX_COUNT_PER_DOCUMENT = 3
_SKETCH_SIZE = 4
# Prior coefficients: assume a text is clean unless it contains toxic terms.
_PRIOR = (-2.0, 1.0)
_L2_PENALTY = 0.05


@dataclass
class Lexicon:
    """Hashed ``terms`` and their ``weights`` (log enrichment in toxic text)."""

    terms: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a constant 1 and log1p of the maximum sliding-window weight for each text."""
        if is_long(texts):
            chunk_weights = [
                self._word_weights(chunk)[1] for chunk in pieces(texts, rb"[\0-@]")
            ]
            word_weights = np.concatenate(chunk_weights)
            text_indices = np.broadcast_to(0, len(word_weights))
        else:
            text_indices, word_weights = self._word_weights(texts)
        hits = np.flatnonzero(word_weights)
        positions = text_indices[hits] << 32 | hits
        cumulative_weights = np.append(0, np.cumsum(word_weights[hits]))
        window_sums = (
            cumulative_weights[np.searchsorted(positions, positions + WINDOW_WORDS)]
            - cumulative_weights[:-1]
        )
        max_window_sums = np.zeros(len(texts))
        np.maximum.at(max_window_sums, text_indices[hits], window_sums)
        return np.column_stack([np.ones(len(texts)), np.log1p(max_window_sums)])

    @cached_property
    def _known(self) -> pd.Index:
        return pd.Index(self.terms)

    def _word_weights(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and maximum term weight."""
        text_indices, terms = extract_term_hashes(texts)
        weights = np.append(self.weights, 0)
        word_weights = np.zeros(len(text_indices))
        for word_indices, hashes in terms:
            word_weights[word_indices] = np.maximum(
                word_weights[word_indices], weights[self._known.get_indexer(hashes)]
            )
        return text_indices, word_weights


@dataclass
class ToxicityModel:
    """A deobfuscation model, a lexicon of toxic terms and logistic regression coefficients."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 16_000
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id`` and ``label``: 1 for toxic, 0 for clean).

    The character model is fitted on all texts. The lexicon and coefficients use at most
    ``max_training_rows`` labelled texts, with near-duplicates removed. Every discriminative term in
    that sample is kept. Without toxic examples, the model flags nothing.
    """
    character_model = fit_character_model(docs)

    def deobfuscate_and_sketch(texts: pa.RecordBatch) -> dict:
        sketches = compute_similarity_sketches(
            *hash_shingles(texts["text"], 5), _SKETCH_SIZE
        )
        return {
            "text": character_model.restore(texts["text"]),
            "sketch": matrix_to_list_array(sketches.view(np.int64)),
        }

    sample = sample_labelled_docs(
        docs, labels.where("label IN (0, 1)"), max_training_rows
    )
    inputs = {"text": col("text")}
    sample = _drop_near_duplicates(
        materialize(
            append_computed_columns(
                sample,
                inputs,
                "text string, sketch array<long>",
                deobfuscate_and_sketch,
            )
        )
    )
    lexicon = _fit_lexicon(sample)

    def extract_features(texts: pa.RecordBatch) -> dict:
        return {"features": matrix_to_list_array(lexicon.features(texts["text"]))}

    table = (
        append_computed_columns(
            sample, inputs, "features array<double>", extract_features
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(_PRIOR))
    coefficients = _fit_logistic(features, *columns_to_numpy(table, "label", "weight"))
    return ToxicityModel(character_model, lexicon, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score``, the probability that the whole text is toxic, and ``predicted`` (0 or 1).

    Null or empty text scores the same as a short text with no toxic terms. Texts are scanned in
    full regardless of length. Rows are scored independently, so duplicates get the same score and
    empty input gives empty output.
    """
    schema = "score double, predicted int"
    return append_computed_columns(
        docs, {"text": text_or_empty()}, schema, partial(_score_texts, model)
    )


def extract_term_hashes(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's text index, and a (word indices, prefix hashes) pair per term length.

    Each pair covers only the words that are long enough for that term length.
    """
    stream, offsets = letter_stream(texts)
    word_ends = np.flatnonzero(stream == 0)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_ends, offsets))
    )
    word_indices = np.arange(len(word_ends))
    positions = np.append(0, word_ends + 1)[:-1]
    hashes = np.ones(len(word_ends), np.uint64)
    terms = []
    for length in range(1, TERM_LENGTHS.stop):
        symbols = stream[positions]
        hashes = ((hashes ^ hashes >> 29) + symbols) * GOLDEN_GAMMA
        if length in TERM_LENGTHS:
            terms.append((word_indices, hashes.view(np.int64)))
        remaining = np.flatnonzero(symbols > 0)
        word_indices = word_indices[remaining]
        positions = positions[remaining] + 1
        hashes = hashes[remaining]
    return text_indices, terms


def _score_texts(model: ToxicityModel, texts: pa.RecordBatch) -> dict:
    features = model.lexicon.features(model.characters.restore(texts["text"]))
    scores = sigmoid((features * model.coefficients).sum(axis=1))
    return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates so that variants of one toxic text don't make its rare words look toxic."""
    sketch_values = sample.select(
        "doc_id", "label", explode("sketch").alias("coordinate")
    )
    min_doc_ids = sketch_values.groupBy("label", "coordinate").agg(
        F.min("doc_id").alias("first")
    )
    duplicates = (
        sketch_values.join(broadcast(min_doc_ids), ["label", "coordinate"])
        .where("doc_id > first")
        .groupBy("doc_id", "label")
        .count()
        .where(col("count") >= _SKETCH_SIZE // 2)
    )
    return sample.join(
        broadcast(materialize(duplicates)), ["doc_id", "label"], "left_anti"
    ).drop("sketch")


def _fit_lexicon(sample: DataFrame) -> Lexicon:
    counts = map_slices(sample, "term long, toxic long, clean long", _count_terms)
    counts = materialize(
        counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean"))
        )
    )
    n_toxic, n_clean = (
        1 + (n or 0) for n in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    selected_terms = counts.selectExpr(
        "term",
        f"toxic / (clean + 1) * {n_clean / n_toxic!r}D AS enrichment",
        f"toxic * log(toxic / (toxic + clean) / {toxic_fraction!r}D) + "
        f"clean * log(greatest(clean, 1) / (toxic + clean) / {1 - toxic_fraction!r}D) AS surprise",
    ).where(
        (col("enrichment") >= MIN_ENRICHMENT) & (col("surprise") >= MIN_SIGNIFICANCE)
    )
    terms, enrichment = columns_to_numpy(
        selected_terms.toArrow().sort_by("term"), "term", "enrichment"
    )
    # Multiples of 1/256 sum exactly, which keeps a text's score independent of its batch.
    return Lexicon(terms, np.round(np.log(enrichment) * 256) / 256)


def _count_terms(sample: pa.RecordBatch) -> dict:
    """Count terms by label, collapsing consecutive repeats and capping the count per document."""
    word_text_indices, terms = extract_term_hashes(sample["text"])
    text_indices = word_text_indices[np.concatenate([w for w, _ in terms])]
    hashes = np.hstack([h for _, h in terms])
    is_new = is_run_start(text_indices, hashes)
    text_indices = text_indices[is_new]
    hashes = hashes[is_new]
    doc_term_ids = pd.factorize(hashes + mix64(text_indices).view(np.int64))[0]
    weights = np.minimum(1, _MAX_COUNT_PER_DOCUMENT / np.bincount(doc_term_ids))[
        doc_term_ids
    ]
    term_ids, unique_terms = pd.factorize(hashes)
    bin_indices = 2 * term_ids + sample["label"].to_numpy()[text_indices]
    counts = (
        np.bincount(bin_indices, weights, 2 * len(unique_terms))
        .round()
        .astype(np.int64)
    )
    return {"term": unique_terms, "toxic": counts[1::2], "clean": counts[::2]}


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with bounded Newton steps and an L2 penalty centered on the prior."""
    coefficients = np.array(_PRIOR)
    for _ in range(200):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + _L2_PENALTY * (
            coefficients - _PRIOR
        )
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(_PRIOR))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    # Keep the slope non-negative so toxic terms never lower the score, regardless of the labels.
    return coefficients.clip([-np.inf, 0])
