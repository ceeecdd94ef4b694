"""Convert texts to code points, or to streams of lower-case letters with a 0 after each word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surgeline.llm.arrays import to_flat_bytes, lengths_to_offsets, segment_sums

# Unicode has no letters beyond its first four planes.
_LAST_LETTER = 0x3FFFF


def _build_lower_case_table() -> np.ndarray:
    table = np.zeros(_LAST_LETTER + 1, np.uint32)
    codes = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[codes] = [ord(chr(code).lower()[0]) for code in codes.tolist()]
    return table


_LOWER_CASE = _build_lower_case_table()


def to_codes(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_text(codes: np.ndarray) -> str:
    """Convert an array of code points to a string; the inverse of ``to_codes``."""
    return str(codes.astype("<u4", copy=False).data, "utf-32-le")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of non-null texts, with a newline appended to each."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    codes = to_codes(str(to_flat_bytes(terminated)[0].data, "utf-8"))
    return codes, lengths_to_offsets(pc.utf8_length(terminated).to_numpy())


def lower_letters(codes: np.ndarray) -> np.ndarray:
    """Map letters to lower case and all other code points to 0."""
    return _LOWER_CASE.take(codes, mode="clip")


def letter_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the letter stream and offsets of non-null texts. Texts with no letters become empty."""
    codes, offsets = code_points(texts)
    letters = lower_letters(codes)
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    return letters[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def lagged_symbols(stream: np.ndarray, length: int) -> list[np.ndarray]:
    """Return a letter stream at lags 0 to ``length`` - 1, with 0 before the start of a word."""
    lagged = [stream]
    for lag in range(1, length):
        shifted = np.zeros_like(stream)
        shifted[lag:] = stream[:-lag]
        lagged.append(shifted if lag == 1 else shifted * (lagged[-1] > 0))
    return lagged
