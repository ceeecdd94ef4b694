"""Brute-force reference implementations of shingle similarity, and synthetic near-duplicates."""

import random
import re
from itertools import combinations

from surgeline.llm.words import WORD_PATTERN
from surgeline.llm.bucket_links import find_similar_components
from surgeline.llm.set_overlap import SimilarityThreshold
from tests.llm.corpus import create_documents_df, create_df, random_text, words


def shingles(text: str | None, shingle_size: int) -> set:
    tokens = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_similar_pairs(
    texts: list, shingle_size: int, percent: int = 80
) -> list[tuple[int, int]]:
    shingle_sets = enumerate(shingles(text, shingle_size) for text in texts)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = words(rng, 1)[0] + "q"
    return " ".join(tokens)


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate variants above and below the threshold, chained edits and shared boilerplate."""
    base = random_text(rng, 120)
    boilerplate = random_text(rng, 100)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(80)]
    padded = [
        f"{boilerplate} {random_text(rng, rng.randint(8, 60))}" for _ in range(60)
    ]
    return rng.sample(chain + variants + padded, k=166)


def components_in_one_bucket(
    spark, texts: list[str], percent: int, block_shingles: int
) -> dict:
    member_rows = [
        (0, doc_id, len(shingles(text, 4))) for doc_id, text in enumerate(texts)
    ]
    members = create_df(spark, member_rows, "bucket long, id long, size long")
    docs = create_documents_df(spark, texts).toDF("id", "text")
    components = dict(
        find_similar_components(
            members, docs, SimilarityThreshold(4, percent), block_shingles
        ).collect()
    )
    return {doc_id: components.get(doc_id, doc_id) for doc_id in range(len(texts))}
