"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_hash(key, seed) -> Column:
    """A draw in [0, 1) from a key and a seed: md5 of ``seed:key``, first 8 hex digits / 2^32.

    It replaces random draws, so samples and splits repeat for a seed and do
    not depend on how rows are partitioned. The same formula is easy to state
    in SQL, so sampled results have exact checks.
    """
    text = F.concat(F.lit(str(seed)), F.lit(":"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL (never raises under ANSI)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def finite_or(value, fallback: float = -1.0) -> Column:
    """The value when it is a finite number, else the fallback."""
    v = col(value)
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v).otherwise(F.lit(fallback))


def list_size(c) -> Column:
    """Number of elements; a NULL list counts as empty."""
    return F.coalesce(F.size(col(c)), F.lit(0))


def space_piece_count(c) -> Column:
    """Pieces between single spaces, empty pieces included (``"a  b "`` has 4, ``""`` has 1)."""
    return F.size(F.split(col(c), " ", -1))


def space_piece_count_dropping_final(c) -> Column:
    """Like :func:`space_piece_count`, minus one when the text is empty or ends in a space."""
    c = col(c)
    drop = (F.length(c) == 0) | c.endswith(" ")
    return space_piece_count(c) - F.when(drop, 1).otherwise(0)


def present_values(*cols) -> Column:
    """Sorted array of the non-NULL, non-NaN values of several numeric columns."""
    arr = F.array(*[col(c).cast("double") for c in cols])
    return F.array_sort(F.filter(arr, lambda x: x.isNotNull() & ~F.isnan(x)))


def array_median(arr) -> Column:
    """Median of a sorted numeric array, mean of the two middle values for an even size."""
    arr = col(arr)
    n = F.size(arr)
    lo = F.get(arr, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(arr, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def array_sum(arr) -> Column:
    return F.aggregate(col(arr), F.lit(0.0), lambda acc, x: acc + x)


def clip(c, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))
