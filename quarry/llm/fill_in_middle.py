"""Rearrange texts so that a model learns to fill in a missing middle part.

Each text is cut in two places into prefix, middle and suffix, and the middle
is moved to the end behind markers. The places come from a hash of the
document's id, so they do not depend on how rows are spread over tasks. Cuts
fall between characters, words or lines; a rank index over all boundaries of a
slice of texts turns the chosen ranks into byte offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rank_index import RankIndex
from quarry.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Share of texts left as they are, and share of the others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

# Bytes whose boundaries are held at full width at a time.
INDEXED_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Whether a unit starts at a byte, given the byte and the one before it.
STARTS = {
    "character": lambda byte, before: (byte & 0xC0) != 0x80,
    "word": lambda byte, before: ~_SPACE[byte] & _SPACE[before],
    "line": lambda byte, before: before == 10,
}


def unit_index(data: np.ndarray, bounds: np.ndarray, unit: str) -> tuple[RankIndex, np.ndarray]:
    """Index of all unit starts in the joined texts, and the rank of each text's first unit.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]`` and has a unit start at its
    first byte; the end of the last text is one more boundary.
    """
    index, ranks = RankIndex(), np.zeros(len(bounds), np.int64)
    for begin in range(0, len(data), INDEXED_BYTES):
        part = data[begin:begin + INDEXED_BYTES]
        before = np.concatenate((data[begin - 1:begin] if begin else part[:1], part[:-1]))
        starts = STARTS[unit](part, before)
        inside = bounds[(bounds >= begin) & (bounds < begin + len(part))]
        starts[inside - begin] = True
        offsets = np.flatnonzero(starts) + begin
        ranks += np.searchsorted(offsets, bounds)
        index.add(offsets)
    index.add(np.array([len(data)]))
    index.finish()
    return index, ranks


def _rearranged(unit: str):
    """A mapInArrow function from (doc_id, text, form, first, second) to the cut and joined texts."""
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.large_string())
                bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
                begin, end = int(bounds[0]), int(bounds[-1])
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begin:end]
                bounds = bounds - begin
                index, ranks = unit_index(data, bounds, unit)
                units = np.diff(ranks)
                one, two = (part.column(c).to_numpy() % (units + 1) for c in ("first", "second"))
                low, high = np.minimum(one, two), np.maximum(one, two)
                cuts = zip(bounds[:-1].tolist(), index.offsets(ranks[:-1] + low).tolist(),
                           index.offsets(ranks[:-1] + high).tolist(), bounds[1:].tolist())
                whole, joined = memoryview(data), []
                for form, (a, b, c, d) in zip(part.column("form").to_pylist(), cuts):
                    if form == "plain":
                        joined.append(bytes(whole[a:d]))
                    elif form == "psm":
                        joined.append(b"".join((b"<P>", whole[a:b], b"<S>", whole[c:d], b"<M>", whole[b:c])))
                    else:
                        joined.append(b"".join((b"<S>", whole[c:d], b"<P>", whole[a:b], b"<M>", whole[b:c])))
                plain = pc.equal(part.column("form"), "plain")
                nothing = pa.scalar(None, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(units), part.column("form"),
                     pc.if_else(plain, nothing, pa.array(low)), pc.if_else(plain, nothing, pa.array(high - low)),
                     pa.array(joined, pa.binary()).view(pa.string())],
                    ["doc_id", "n", "form", "prefix_units", "middle_units", "output"])
    return rearrange


def fill_in_middle(documents: DataFrame, unit: str = "character", plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = 1) -> DataFrame:
    """Cut and rearrange documents (doc_id long, text string), one row per input row.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_units``,
    ``middle_units`` and ``output``. Form ``psm`` is prefix, suffix, middle, each
    behind its marker; ``spm`` starts with the suffix; ``plain`` is the text
    itself, with null lengths. A text is plain if it is empty or already holds a
    marker, and by chance in ``plain_percent`` of cases. ``unit`` is
    ``character``, ``word`` (a cut falls before a word) or ``line``.

    A null text counts as empty, a null doc_id as an id of its own. Rows that
    repeat an id are cut at the same hash values. Further columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(group: int) -> Column:
        return F.conv(F.substring("digest", 8 * group + 1, 8), 16, 10).cast("long")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (number(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest"))
    return rows.select("doc_id", "text", form.alias("form"), number(0).alias("first"), number(1).alias("second")) \
        .mapInArrow(_rearranged(unit), "doc_id long, n long, form string, prefix_units long, middle_units long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .otherwise(F.concat(parts[2], parts[3], parts[1]))


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the rearranged ``documents`` table, and of the texts rebuilt from it."""
    done = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    return done.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
