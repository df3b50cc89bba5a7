"""The trie of conversation prefixes: how many conversations share each opening.

A node stands for one sequence of first turns. Conversations become rows of
``BLOCK`` positional turn columns, and a SQL ROLLUP over those columns counts
all their prefixes in one aggregate. Longer conversations continue in further
rows, keyed by the node where the row before ended. Totals over subtrees use
the same ROLLUP over the nodes, after the totals of later blocks were handed
to the nodes that they hang from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint

BLOCK = 8
TURNS = [f"t{i}" for i in range(BLOCK)]
# Bytes of the digest in a turn's id; four bytes with the length of its text follow.
ID_BYTES = 16
# Conversation ids joined into one piece before they are digested.
IDS_IN_PIECE = 10_000

PATHS = f"block, before, prior, ROLLUP({', '.join(TURNS)})"
WIDTH = f"{BLOCK} - bit_count(grouping_id())"

_BLOCK_ROW = pa.schema([("conv_id", pa.int64()), ("block", pa.int32()), ("before", pa.binary()), ("prior", pa.binary()),
                        *[(t, pa.binary()) for t in TURNS], ("turns_here", pa.int32()), ("goes_on", pa.bool_())])
_BLOCK_TYPES = (f"conv_id long, block int, before binary, prior binary, {', '.join(f'{t} binary' for t in TURNS)}, "
                "turns_here int, goes_on boolean")


def _turn_id(role: Column, text: Column) -> Column:
    """A digest of role and text, followed by the number of characters of the text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.unhex(F.sha2(content, 256)), 1, ID_BYTES), F.unhex(F.lpad(F.hex(F.length(text)), 8, "0")))


def _node_id(prior: Column, turns: list[Column]) -> Column:
    """The node that ``turns`` lead to from the node ``prior``; ``prior`` itself if all are null."""
    path = F.concat(prior, *[F.coalesce(t, F.lit(b"")) for t in turns])
    return F.when(turns[0].isNull(), prior).otherwise(F.substring(F.unhex(F.sha2(path, 256)), 1, ID_BYTES)) \
        if turns else prior


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ids, sorted by conversation and turn, to one row per block of turns.

    Only the turns of the open block are held. A row without a turn id just
    says that its conversation exists.
    """
    nothing = object()
    current, block, before, prior, turns = nothing, 0, b"", b"", []
    rows: list[tuple] = []

    def close(goes_on: bool) -> None:
        rows.append((current, block, before, prior, *turns, *[None] * (BLOCK - len(turns)), len(turns), goes_on))

    def taken() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[] for _ in _BLOCK_ROW]
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCK_ROW)], schema=_BLOCK_ROW)
        rows.clear()
        return out

    for batch in batches:
        for conversation, turn in zip(batch.column("conv_id").to_pylist(), batch.column("id").to_pylist()):
            if current is nothing or conversation != current:
                if current is not nothing:
                    close(False)
                current, block, before, prior, turns = conversation, 0, b"", b"", []
            if turn is None:
                continue
            if len(turns) == BLOCK:
                close(True)
                before, prior = prior, hashlib.sha256(prior + b"".join(turns)).digest()[:ID_BYTES]
                block, turns = block + 1, []
            turns.append(turn)
        yield taken()
    if current is not nothing:
        close(False)
        yield taken()


def _rolled_up(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` for every prefix of the turn columns, with ``node``, ``parent`` and ``depth``.

    The empty prefix of a later block is the node where the block before
    ended, which is counted there.
    """
    every = rows.sparkSession.sql(f"SELECT block, before, prior, {', '.join(TURNS)}, {WIDTH} AS width, {totals} "
                                  f"FROM {{rows}} GROUP BY {PATHS}", rows=rows)
    last = F.get(F.array(*TURNS), F.col("width") - 1)
    turns = [F.col(t) for t in TURNS]
    parents = [F.when(F.col("width") > i + 1, t) for i, t in enumerate(turns)]
    return every.filter(F.when(F.col("width") == 0, F.col("block") == 0).otherwise(last.isNotNull())).select(
        "*", _node_id(F.col("prior"), turns).alias("node"),
        F.when((F.col("block") > 0) | (F.col("width") > 0), _node_id(F.col("prior"), parents)).alias("parent"),
        (F.col("block") * BLOCK + F.col("width")).cast("long").alias("depth"), last.alias("last"))


def _later_blocks(nodes: DataFrame) -> DataFrame | None:
    """Totals of all that hangs below the last column of a block: (node, leaves_below, saved_below).

    Blocks form a tree of their own. In each step a block hands its total to
    the ancestor twice as far up as in the step before, so that the number of
    steps is the logarithm of the number of blocks in the longest conversation.
    """
    deepest = nodes.agg(F.max("block")).first()[0]
    if not deepest:
        return None
    blocks = checkpoint(nodes.filter("block > 0").groupBy("prior").agg(
        F.max(F.when(F.col("block") > 1, F.col("before"))).alias("up"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")))
    reach = 1
    while reach < deepest:
        below = blocks.filter("up IS NOT NULL").groupBy(F.col("up").alias("prior")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = blocks.select(F.col("prior").alias("up"), F.col("up").alias("next_up"))
        blocks = checkpoint(blocks.join(below, "prior", "left").join(above, "up", "left").select(
            "prior", F.col("next_up").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
        reach *= 2
    return blocks.select(F.col("prior").alias("node"), F.col("leaves").alias("leaves_below"), F.col("saved").alias("saved_below"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) to pieces of comma-joined ids, in order."""
    node, ids = None, []
    for batch in batches:
        rows: list[tuple] = []
        for at, conversation in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (at != node or len(ids) == IDS_IN_PIECE):
                rows.append((node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = at
            ids.append(conversation)
        yield _piece_batch(rows)
    if ids:
        yield _piece_batch([(node, ids[0], ",".join(map(str, ids)))])


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([r[0] for r in rows], pa.binary()),
                                       "first": pa.array([r[1] for r in rows], pa.int64()),
                                       "ids": pa.array([r[2] for r in rows], pa.string())})


def _piece_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces to one digest per node; the joined ids are never held together."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if digest is not None and at == node:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = at, hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if digest is not None:
        yield _digest_batch([(node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([r[0] for r in rows], pa.binary()),
                                       "ends_sha256": pa.array([r[1] for r in rows], pa.string())})


def _end_digests(blocks: DataFrame) -> DataFrame:
    """(node, ends_sha256) over the ids of the conversations that end at a node.

    Ids are first joined into pieces in partitions cut by node and id, so a
    node where very many conversations end is spread over tasks.
    """
    ends = blocks.filter("NOT goes_on AND conv_id IS NOT NULL").select(
        _node_id(F.col("prior"), [F.col(t) for t in TURNS]).alias("node"), "conv_id")
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id") \
        .mapInArrow(_pieces, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first") \
        .mapInArrow(_piece_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie over turns (conv_id long, turn long, role string, text string).

    Turns are equal if role and text are; a null role or text is empty. Within a
    conversation they follow their number, null first, and rows with the same
    number follow a digest of their content; repeated rows all count.
    ``conversations`` (conv_id) adds conversations that may have no turns; they
    belong to the root only. Rows with a null conv_id form one conversation,
    which counts but is never named. Without any conversation there is no node.
    Further columns are ignored.

    Returns per node ``conv_id`` (the smallest one that starts this way),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of its subtree (characters that need no second pass when
    the node's conversations share it), and ``ends_sha256`` over the ascending,
    comma-joined ids of the conversations that end here.
    """
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       _turn_id(F.col("role"), F.col("text")).alias("id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    blocks = checkpoint(ids.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("id"))
                        .mapInArrow(_block_rows, _BLOCK_TYPES))
    counted = _rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, "
                                 "max(turns_here + int(goes_on)) AS longest")
    length = F.coalesce(F.conv(F.hex(F.substring("last", ID_BYTES + 1, 4)), 16, 10).cast("long"), F.lit(0))
    nodes = checkpoint(counted.select(
        "block", "before", "prior", *TURNS, "width", "node", "parent", "depth", "conv_id", "n_convs",
        (F.col("longest") == F.col("width")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * length).alias("saved")))
    own = nodes.select("node", "block", "before", "prior", *TURNS, "leaf", "saved")
    later = _later_blocks(nodes)
    if later is not None:
        own = own.join(later, "node", "left").withColumns({
            "leaf": F.col("leaf") + F.coalesce("leaves_below", F.lit(0)), "saved": F.col("saved") + F.coalesce("saved_below", F.lit(0))})
    totals = _rolled_up(own, "sum(leaf) AS n_leaves, sum(saved) AS saved_tokens").select("node", "n_leaves", "saved_tokens")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    facts = nodes.select("node", "parent", "conv_id", "depth", "n_convs")
    for more in (totals, children, _end_digests(blocks)):
        facts = facts.unionByName(more, allowMissingColumns=True)
    told = checkpoint(facts.groupBy("node").agg(*[F.max(c).alias(c) for c in facts.columns if c != "node"]))
    parents = told.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return told.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
