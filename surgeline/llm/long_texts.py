"""Split texts that are too long to process at once into chunks, without affecting results."""

import re
from collections.abc import Iterator

import pyarrow as pa

from surgeline.llm.arrays import to_flat_bytes

PIECE_BYTES = 2**20
_CHARACTER_START = rb"[^\x80-\xbf]"


def is_long(texts: pa.Array) -> bool:
    """Return whether a slice is a single text long enough to need chunking."""
    return len(texts) == 1 and texts.nbytes > PIECE_BYTES


def pieces(text: pa.Array, boundary_pattern: bytes) -> Iterator[pa.Array]:
    """Yield chunks of one text, ending each at the first boundary match after ``PIECE_BYTES``."""
    data, start = to_flat_bytes(text)[0], 0
    while match := re.compile(boundary_pattern).search(data.data, start + PIECE_BYTES):
        yield pa.array([data[start : match.start()].tobytes()], pa.string())
        start = match.start()
    yield pa.array([data[start:].tobytes()], pa.string())


def split_with_overlaps(
    texts: pa.Array, context_chars: int
) -> Iterator[tuple[pa.Array, int]]:
    """Yield overlapping chunks of a long text with sign 1, and their overlaps with sign -1.

    For any per-character count that depends on at most ``context_chars`` preceding characters, the
    signed sum equals the count over the whole text, so splits can fall anywhere. A slice that is
    not a single long text is yielded unchanged.
    """
    if not is_long(texts):
        yield texts, 1
        return
    overlap = ""
    for chunk in pieces(texts, _CHARACTER_START):
        if overlap:
            yield pa.array([overlap]), -1
        extended = overlap + chunk[0].as_py()
        yield pa.array([extended]), 1
        overlap = extended[-context_chars:]
