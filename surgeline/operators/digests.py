"""Content digests that are independent of row order and file layout.

A digest is the sum of the rows' 64-bit hashes, so partial digests can be merged by addition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from surgeline.operators.grouping import summarize


def digest_sql(columns: Sequence[str]) -> str:
    """Return SQL for the aggregate ``digest`` of the given columns."""
    # xxhash64 skips nulls, so hash a null flag too to detect values that shift between columns.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))) AS digest"


def compute_digests(
    df: DataFrame, columns: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Compute ``n_rows`` and the ``digest`` of the given columns for each group."""
    return summarize(df, by, "count(*) AS n_rows", digest_sql(columns))


def merge_digests(digests: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up partial digests and row counts to a coarser grouping."""
    return summarize(digests, by, "sum(n_rows) AS n_rows", "sum(digest) AS digest")


def compute_version_from_digests(digests: DataFrame) -> str:
    """Combine all digests and row counts into a single version string."""
    n_rows, digest = merge_digests(digests, []).first()
    return f"{n_rows or 0}:{digest or 0}"


def compute_content_version(df: DataFrame) -> str:
    """Return a version string that changes if and only if the rows change."""
    return compute_version_from_digests(compute_digests(df, df.columns, []))


def find_changed_stations(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    """Return stations whose digests differ, with their ``change`` and old and new row counts.

    ``change`` is 'added', 'removed' or 'revised'. Both inputs must have one row per station.
    """
    before, after = (
        digests.selectExpr("station_name", f"struct(n_rows, digest) AS {alias}")
        for alias, digests in (("old", old_digests), ("new", new_digests))
    )
    change_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END"
    changed = before.join(after, "station_name", "full").filter("NOT old <=> new")
    return changed.selectExpr(
        "station_name",
        f"{change_sql} AS change",
        "nvl(old.n_rows, 0) AS n_before",
        "nvl(new.n_rows, 0) AS n_after",
    )
