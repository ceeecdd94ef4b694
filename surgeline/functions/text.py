"""Parsing of station names and numeric values in threshold files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    decode,
    flatten,
    forall,
    isnull,
    lit,
    lpad,
    nanvl,
    transform,
    unhex,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Stricter than a cast, which would also accept "1.5d", "0x1p3" and "inf".
_NUMBER_OR_NAN = r"(?i)\A(nan|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?)\z"
_BYTE_ORDER_MARK = "0000FEFF"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def decode_code_points(codes: Column | str) -> Column:
    """Decode Unicode code points to a string; null if the array or any code is null or invalid."""
    all_valid = forall(
        codes, lambda code: code.between(0, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    )
    hex_digits = array_join(
        transform(codes, lambda code: lpad(F.hex(code), 8, "0")), ""
    )
    return when(
        all_valid, decode(unhex(concat(lit(_BYTE_ORDER_MARK), hex_digits)), "UTF-32")
    )


def normalize_station_names(cells: Column | str, codes: Column | str) -> Column:
    """Extract trimmed names from a string matrix, falling back to arrays of code points."""
    names = coalesce(
        _flatten_cells(cells), transform(codes, decode_code_points), array()
    )
    return transform(names, strip)


def normalize_thresholds(cells: Column | str) -> Column:
    """Parse a string matrix into an array of doubles, with null for missing values.

    Returns an empty array if any cell is non-numeric, because the field then contains something
    other than thresholds.
    """
    texts = transform(_flatten_cells(cells), strip)
    all_parseable = forall(
        texts, lambda text: isnull(text) | text.rlike(_NUMBER_OR_NAN)
    )
    numbers = transform(texts, lambda text: nanvl(text.try_cast("double"), lit(None)))
    return coalesce(when(all_parseable, numbers), array())


def _flatten_cells(cells: Column | str) -> Column:
    return flatten(array_compact(cells))
