"""Joins against dictionary-like tables and profiles.

The looked-up side is computed once and stored. It is broadcast after its
size in bytes is checked against a bound. Beyond the bound it stays a stored
table that is joined by shuffle: adaptive execution can then split the rows of
a very frequent key over several tasks and repeat the one matching row, which
it cannot do where that side is an aggregate in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint

# Size of a table that may be shipped to every task, and what a row takes beside its values.
BROADCAST_BYTES = 64_000_000
ROW_BYTES = 64


def checked_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``df`` stored, and broadcast if it takes at most ``max_bytes``."""
    stored = checkpoint(df)
    size = stored.agg(F.sum(F.length(F.to_json(F.struct("*"))) + ROW_BYTES)).first()[0] or 0
    return F.broadcast(stored) if size <= (BROADCAST_BYTES if max_bytes is None else max_bytes) else stored


def collect_bounded(df: DataFrame, max_rows: int):
    """Collect a result whose size is bounded by construction; fail loudly otherwise."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows to bring to the driver")
    return rows
