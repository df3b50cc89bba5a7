"""Column expressions over spans in a text: ``array<struct<start, rank, kind, end>>``.

Positions count characters (code points) from 0, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each span replaced by ``mark``; spans are sorted by start and may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        piece = F.when(s["start"] >= done["at"], F.concat(between, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
