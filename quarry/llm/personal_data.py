"""Personal data in texts, and the terms that give its owners away.

Email and IP addresses, payment cards and phone numbers are found by their
form. Each of them is a protected entity. A term discloses an entity if both
appear in the same documents far more often than chance: the pointwise mutual
information of term and entity is compared with the information content of
the entity. Counts come from whole documents of the whole corpus. Terms above
the threshold are removed, or generalised where the disclosure is weaker,
wherever they stand in a document that holds the entity.

One document, or copies of one, cannot tell a disclosing term from any other
rare word in it. A term therefore needs two documents that are not near copies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import SPAN, redacted, written
from quarry.llm.words import Words, mix, shingles, slices
from quarry.session import checkpoint

KINDS = ("email", "ip", "card", "phone")

# Shares of an entity's information that a term may disclose before it is generalised, and removed.
GENERALISE, REMOVE = 0.5, 0.8
# Terms that a task counts before it hands the counts on and starts afresh.
COUNTED_TERMS = 200_000

_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]")

# Sketches of a document: two numbers of four lanes with 16 bits each.
_SKETCHES = ("sketch_a", "sketch_b")
_LANES = 4


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of email addresses, leftmost and without overlap, found from their @ signs."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > last and text[begin - 1] in _BEFORE_AT:
            begin -= 1
        match = _AFTER_AT.match(text, at) if begin < at else None
        if match:
            out.append((begin, match.end()))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    return out


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind, then start."""
    out = [("email", a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(m[0]))
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGITS.findall(m[0])) <= 15:
                out.append(("phone", *m.span()))
    return out


def _terms(text: str) -> Iterator[re.Match]:
    """The words of a text outside email addresses, the only personal data with letters."""
    parts, last = [], 0
    for begin, end in emails(text):
        parts += [text[last:begin], " " * (end - begin)]
        last = end
    return _WORD.finditer("".join([*parts, text[last:]]) if parts else text)


def _sketches(texts: pa.Array) -> np.ndarray:
    """Least hashes of the word pairs of each text, one per lane: the share of lanes in which texts agree follows their similarity."""
    out = np.zeros((len(texts), len(_SKETCHES)), np.uint64)
    for i, pairs in enumerate(shingles(Words(texts, lower=True), 2)):
        for k in range(len(_SKETCHES) * _LANES if len(pairs) else 0):
            least = mix(pairs ^ mix(np.array([k + 1], np.uint64))).min()
            out[i, k // _LANES] |= (mix(np.array([least]))[0] & np.uint64(0xFFFF)) << np.uint64(16 * (k % _LANES))
    return out.view(np.int64)


def _spread() -> list:
    """Aggregates for ``_independent``."""
    return [f(c).alias(f"{name}_{c}") for c in _SKETCHES for name, f in (("all", F.bit_and), ("any", F.bit_or))]


def _independent():
    """Whether a group has documents that are not near copies: all of its sketches agree in less than half of the lanes."""
    lanes = [(F.shiftright(F.col(f"all_{c}").bitwiseXOR(F.col(f"any_{c}")), 16 * k).bitwiseAND(F.lit(0xFFFF)) == 0).cast("int")
             for c in _SKETCHES for k in range(_LANES)]
    return 2 * reduce(add, lanes) < len(lanes)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entities of every document; those that have some also keep their text and get sketches."""
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    for batch in batches:
        for part in slices(batch):
            texts = part.column("text").to_pylist()
            found = [entities(t) if t else [] for t in texts]
            names = [sorted({f"{k}:{re.sub(r'[^0-9a-z@.]', '', t[a:b].lower())}" for k, a, b in f})
                     for t, f in zip(texts, found)]
            held = pa.array([t if f else None for t, f in zip(texts, found)], pa.string())
            spans = [[{"start": a, "rank": KINDS.index(k), "kind": k, "end": b} for k, a, b in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string())), held,
                 *[pa.array(c) for c in _sketches(held).T]], ["doc_id", "spans", "entities", "text", *_SKETCHES])


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            terms = [sorted({m[0].lower() for m in _terms(t)}) for t in part.column("text").to_pylist()]
            yield part.drop_columns(["text"]).append_column("terms", pa.array(terms, pa.list_(pa.string())))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every occurrence of the telling terms of each document."""
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    for batch in batches:
        for part in slices(batch):
            out = []
            for text, telling in zip(part.column("text").to_pylist(), part.column("telling").to_pylist()):
                kinds = {t["term"]: t["kind"] for t in telling}
                out.append([{"start": m.start(), "rank": len(KINDS), "kind": kinds[m[0].lower()], "end": m.end()}
                            for m in _terms(text) if m[0].lower() in kinds])
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(out, pa.list_(span))], ["row", "terms"])


def _bucket(words: list[str], bits: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w.encode()) >> (64 - bits) for w in words], np.int64)


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                      ["term", "n"])


def _document_frequency(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of the given terms occurs.

    Tasks drop words by a bit table of the terms' hashes, whose size is fixed,
    and add up what is left before it leaves them, so a common term crosses the
    shuffle once per task and not once per document.
    """
    bits = 20
    set_bits = terms.select("term").distinct().mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array(np.unique(_bucket(b.column(0).to_pylist(), bits)))], ["bit"])
                         for b in batches), "bit long").distinct().collect()
    wanted = np.zeros(1 << bits, bool)
    wanted[[r["bit"] for r in set_bits]] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(shared.value).astype(bool)
        seen: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part.column("text").to_pylist():
                    own = list({m[0].lower() for m in _terms(text or "")})
                    if own:
                        seen.update(own[i] for i in np.flatnonzero(table[_bucket(own, bits)]))
                if len(seen) > COUNTED_TERMS:
                    yield _counts(seen)
                    seen.clear()
        yield _counts(seen)

    counted = texts.select("text").mapInArrow(words, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    return counted.join(terms.select("term").distinct(), "term", "left_semi")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data and disclosing terms of documents (doc_id long, text string).

    Returns one row per input row: ``doc_id`` and ``spans``, first the entities
    by kind and start, then terms of kind ``generalise`` or ``remove`` by start.
    Null and empty texts have none. Null and repeated doc_ids are treated like
    others. Further columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = ", ".join(f"{c} long" for c in _SKETCHES)
    # Row numbers are stored with the rows, so they stay the same in all later steps.
    scanned = checkpoint(texts.mapInArrow(
        _scan, f"doc_id long, spans array<{SPAN}>, entities array<string>, text string, {sketches}"
    ).withColumn("row", F.monotonically_increasing_id()))
    held = scanned.filter(F.size("entities") > 0).select("row", F.explode("entities").alias("entity"), *_SKETCHES)
    shared = checkpoint(held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), *_spread()).filter(
        _independent()).select("entity", "n_entity"))
    if shared.isEmpty():
        return scanned.select("doc_id", "spans")
    holders = held.join(shared, "entity").groupBy("row").agg(F.collect_list("entity").alias("entities"))
    worded = checkpoint(holders.join(scanned.select("row", "text", *_SKETCHES), "row").mapInArrow(
        _distinct_terms, f"row long, entities array<string>, {sketches}, terms array<string>"))
    pairs = worded.select("row", "terms", *_SKETCHES, F.explode("entities").alias("entity")).select(
        "row", "entity", *_SKETCHES, F.explode("terms").alias("term"))
    together = checkpoint(pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both"), *_spread()).filter(
        _independent()).select("entity", "term", "n_both"))
    total = F.lit(float(scanned.count()))
    known = together.join(shared, "entity").join(_document_frequency(texts, together), "term")
    information = F.log2(total / F.col("n_entity"))
    mutual = F.log2(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    share = F.when(information > 0, mutual / information).otherwise(F.lit(0.0))
    telling = known.withColumn("share", share).filter(F.col("share") >= GENERALISE).select(
        "entity", "term", F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise").alias("kind"))
    marked = pairs.join(telling, ["entity", "term"]).groupBy("row", "term").agg(F.max("kind").alias("kind")).groupBy(
        "row").agg(F.collect_list(F.struct("term", "kind")).alias("telling"))
    located = marked.join(scanned.select("row", "text"), "row").mapInArrow(_located, f"row long, terms array<{SPAN}>")
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    return scanned.select("row", "doc_id", "spans").join(located, "row", "left").select(
        "doc_id", F.concat("spans", F.coalesce("terms", none)).alias("spans"))


def sanitised(text, spans):
    """``text`` without the spans found, each replaced by a neutral mark."""
    return redacted(text, F.array_sort(spans), "[private]")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per row of ``documents``: counts per kind, a digest of the entities, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
