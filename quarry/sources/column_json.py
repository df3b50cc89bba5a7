"""Column-oriented JSON documents to rows.

Each document is one object whose fields are columns, each mapping a row id
to that row's value: ``{"price": {"10": 2400.0, "11": 3100.0}, "features":
{"10": ["Elevator"], "11": []}, ...}``. A document is one file, or several
files of which each, in order of their names, goes on after an entry or an
opening brace of the one before.

Large files are read in blocks by many tasks. A first pass finds how far the
text of each block opens or closes strings and brackets, which tells where in
its document a block begins. A second pass cuts the blocks into entries; only
the entries that cross two blocks are put together on the driver. All entries
are then grouped by document and row id, so the work grows in proportion to
the text, and no task holds a whole document. Rows are the row ids of one
column. A column missing for a row id gives NULL, which is how an optional
label (absent in test files) comes out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.ingest import write_and_reload

_TEXT = r'"[^"\\]*(?:\\.[^"\\]*)*"'
_STRING = re.compile(_TEXT, re.S)
_ENTRY = re.compile(rf"\s*({_TEXT})\s*:(.*)", re.S)
# A lone quote begins a string that ends in later text.
_TOKEN = re.compile(_TEXT + r'|["{}\[\],]', re.S)

_CHANGES = pa.schema([("block", pa.int64()), ("inside", pa.bool_()), ("ends_inside", pa.bool_()), ("opened", pa.int64())])
_CELLS = pa.schema([("block", pa.int64()), ("column", pa.string()), ("row", pa.string()), ("value", pa.string()),
                    ("head", pa.string()), ("rest", pa.string()), ("depth", pa.int64())])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """The text of each batch with its commas, apart by block."""
    for batch in batches:
        blocks, values = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]):
            if a < b:
                yield int(blocks[a]), ",".join(values[a:b]) + ","


def _block_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, for a start outside and inside a string: whether it ends inside one, and how many brackets stay open."""
    states = {}
    for block, text in _texts(batches):
        for first in (False, True):
            inside, opened = states.get((block, first), (first, 0))
            bare, quote, _ = _STRING.sub("", '"' + text if inside else text).partition('"')
            opened += bare.count("{") + bare.count("[") - bare.count("}") - bare.count("]")
            states[block, first] = bool(quote), opened
    yield pa.RecordBatch.from_pylist([dict(zip(_CHANGES.names, (*k, *v))) for k, v in states.items()], _CHANGES)


def _cuts(text: str, inside: bool, depth: int) -> Iterator[tuple[str, int, int, int]]:
    """Marks that begin or end a document, column or entry: mark, start, end and the depth after it."""
    shift = int(inside)
    for token in _TOKEN.finditer('"' + text if inside else text):
        mark = token.group()
        if mark == '"':
            return
        if mark[0] == '"':
            continue
        depth += (mark in "{[") - (mark in "}]")
        if depth < 2 or (depth == 2 and mark not in "}]"):
            yield mark, token.start() - shift, token.end() - shift, depth


def _entries(text: str, depth: int, column: str | None) -> tuple[list[tuple], str, int, str | None]:
    """The finished (column, row id, value) entries of ``text``; its unfinished rest, with the depth and column there."""
    found, start = [], 0
    for mark, a, b, after in _cuts(text, False, depth):
        if mark in "{[":
            name = _STRING.search(text, start, a) if after == 2 else None
            column = json.dumps(json.loads(name.group(), strict=False)) if name else None
        elif after == (2 if mark == "," else 1) and (entry := _ENTRY.fullmatch(text, start, a)):
            found.append((column, json.loads(entry[1], strict=False), entry[2]))
        start, depth = b, after
    return found, text[start:], depth, column


def _block_cells(starts: dict[int, tuple[bool, int]]):
    """Entries of each block, and a row with its edges: the text before its first cut and after its last one.

    The column is NULL up to the first column that begins in the block.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = {}
        for block, text in _texts(batches):
            inside, depth = starts[block]
            edge = edges.setdefault(block, {"block": block, "column": None, "head": "", "rest": "",
                                            "depth": None if inside or depth > 2 else depth})
            if edge["depth"] is None:
                text = edge["head"] + text
                _, _, end, edge["depth"] = next(_cuts(text, inside, depth), (None, None, len(text), None))
                edge["head"], text = text[:end], text[end:]
                if edge["depth"] is None:
                    continue
            found, edge["rest"], edge["depth"], edge["column"] = _entries(edge["rest"] + text, edge["depth"], edge["column"])
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(found), pa.int64()), *[pa.array(c, pa.string()) for c in columns],
                 *[pa.nulls(len(found), _CELLS.field(i).type) for i in (4, 5, 6)]], schema=_CELLS)
        yield pa.RecordBatch.from_pylist(list(edges.values()), _CELLS)
    return cells


def read_column_json(spark: SparkSession, path: str, row_schema: T.StructType, key: str,
                     id_column: str | None = None) -> DataFrame:
    """Rows of ``row_schema`` from column-oriented JSON documents under ``path``.

    ``key`` is the column whose map keys enumerate the rows (for example
    ``listing_id``); its values become that column. The row id within its
    document is kept as ``id_column`` when given, with the name of the
    document's first file, since ids repeat across documents.
    """
    pieces = spark.read.option("lineSep", ",").text(path).select(
        F.xxhash64(F.input_file_name(), F.input_file_block_start()).alias("block"), "value",
        F.input_file_name().alias("file"), F.input_file_block_start().alias("start"))
    changes = {(r["block"], r["inside"]): (r["ends_inside"], r["opened"]) for r in pieces.select("block", "value").mapInArrow(
        _block_changes, "block long, inside boolean, ends_inside boolean, opened long").collect()}
    blocks = sorted(pieces.groupBy("file", "start").agg(F.min("block").alias("block")).collect())

    starts, documents, inside, depth, document = {}, {}, False, 0, None
    for file, start, block in blocks:
        document = file if start == 0 and depth == 0 else document
        starts[block], documents[block] = (inside, depth), document
        inside, opened = changes[block, inside]
        depth += opened
    if inside or depth:
        raise ValueError(f"the JSON document that begins in {document} is incomplete")

    cells = write_and_reload(pieces.select("block", "value").mapInArrow(
        _block_cells(starts), "block long, column string, row string, value string, head string, rest string, depth long"),
        "column_json_cells")
    edges = {r["block"]: r for r in cells.filter("head IS NOT NULL").collect()}
    places, crossing, rest, depth, column = [], [], "", 0, None
    for _, _, block in blocks:
        edge = edges[block]
        found, rest, depth, column = _entries(rest + edge["head"], depth, column)
        crossing += [(documents[block], *entry) for entry in found]
        places.append((block, documents[block], column))
        if edge["depth"] is not None:
            rest, depth, column = edge["rest"], edge["depth"], edge["column"] or column

    placed = spark.createDataFrame(places, "block long, _file string, _column string")
    entries = cells.filter("head IS NULL").join(F.broadcast(placed), "block") \
        .select("_file", F.coalesce("column", "_column").alias("_column"), F.col("row").alias("_row"), F.col("value").alias("_value")) \
        .unionByName(spark.createDataFrame(crossing, "_file string, _column string, _row string, _value string"))
    rows = entries.filter(F.col("_column").isin([json.dumps(f.name) for f in row_schema.fields])) \
        .groupBy("_file", "_row").agg(
            F.bool_or(F.col("_column") == json.dumps(key)).alias("_keyed"),
            F.concat_ws(",", F.collect_list(F.concat("_column", F.lit(":"), "_value"))).alias("_object")) \
        .filter("_keyed").withColumn("_object", F.from_json(F.concat(F.lit("{"), "_object", F.lit("}")), row_schema))
    ordered = [F.col("_object")[f.name].alias(f.name) for f in row_schema.fields]
    if id_column:
        ordered += [F.col("_file").alias(f"{id_column}_file"), F.col("_row").alias(id_column)]
    return rows.select(*ordered)
