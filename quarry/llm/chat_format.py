"""Conversations as training text with turn markers, attachments and a loss mask.

A turn holds typed parts. Texts are escaped, and images, audio clips and
documents become placeholders that keep their order; their references and the
number of tokens they will expand to are listed beside the text. All of it
runs as Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# A part of a turn; width and height in pixels, seconds of sound, pages of a document.
PART = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")

# Expanded tokens: per image tile and overview, per second of sound, per page.
TILE_PIXELS, TILE_TOKENS, IMAGE_TOKENS = 512, 170, 85
SECOND_TOKENS, PAGE_TOKENS = 25, 800


def escaped(text: Column) -> Column:
    """Break every ``<|``: one backslash more between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The exact inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes once its placeholder is expanded; 0 for text."""
    tiles = F.ceil(F.greatest(part["width"], F.lit(1)) / TILE_PIXELS) * F.ceil(
        F.greatest(part["height"], F.lit(1)) / TILE_PIXELS)
    size = (F.when(part["kind"] == "image", IMAGE_TOKENS + TILE_TOKENS * F.coalesce(tiles, F.lit(1)))
            .when(part["kind"] == "audio", F.ceil(SECOND_TOKENS * F.coalesce(part["seconds"], F.lit(1.0))))
            .when(part["kind"] == "document", PAGE_TOKENS * F.coalesce(part["pages"], F.lit(1))))
    return F.coalesce(size, F.lit(0)).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _visited(part: Column) -> Column:
    """What a part leaves in the text: its escaped text, or a placeholder."""
    return F.when(_is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(part["kind"], "[^a-z]", ""), F.lit("|>")))


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                            *[F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")]).cast(PART))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, parts array of ``PART``) to one row per conversation.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and end, in
    characters, of each text part of an assistant), ``attachments`` (turn,
    kind, ref, tokens, position; in order) and ``n_tokens_attached``. Turns are
    ordered by number, then role and content; repeated turns all stay. A null
    role or text is empty, a null or empty list of parts is a turn without
    content. Rows with a null conv_id form one conversation. Further columns
    are ignored.
    """
    nothing = F.expr(f"CAST(array() AS array<{PART}>)")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.filter(F.coalesce("parts", nothing), lambda p: p.isNotNull()).alias("parts"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("<|line|>")), F.lit("\n"))
    rows = rows.withColumn("visited", F.transform("parts", _visited)).withColumn("head", head)
    rows = rows.withColumn("piece", F.concat("head", F.array_join("visited", ""), F.lit(END), F.lit("\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "piece")
    before = F.coalesce(F.sum(F.length("piece").cast("long")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("at", before + F.length("head"))
    # Character position of every part of the turn.
    placed = F.aggregate(
        F.arrays_zip("parts", "visited"),
        F.struct(F.col("at").alias("at"), F.expr(f"CAST(array() AS array<struct<part:{PART},start:bigint,end:bigint>>)").alias("out")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["visited"])).alias("at"),
            F.concat(done["out"], F.array(F.struct(
                x["parts"].alias("part"), done["at"].alias("start"),
                (done["at"] + F.length(x["visited"])).alias("end")))).alias("out")),
        lambda done: done["out"])
    rows = rows.withColumn("placed", placed)
    spans = F.transform(F.filter("placed", lambda p: (F.col("role") == "assistant") & _is_text(p["part"])),
                        lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))
    attached = F.transform(F.filter("placed", lambda p: ~_is_text(p["part"])), lambda p: F.struct(
        F.col("turn").alias("turn"), p["part"]["kind"].alias("kind"), p["part"]["ref"].alias("ref"),
        expanded_tokens(p["part"]).alias("tokens"), p["start"].alias("position")))
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", spans.alias("spans"), attached.alias("attached")))).alias("turns"))
    attachments = F.flatten("turns.attached")
    return gathered.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"), F.flatten("turns.spans").alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("n_tokens_attached"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from the formatted text (placeholders stay)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda piece, i: i > 0)
    return F.transform(pieces, lambda piece: F.struct(
        unescaped(F.replace(F.substring_index(piece, "\n", 1), F.lit("<|line|>"), F.lit("\n"))).alias("role"),
        unescaped(F.substring_index(F.substr(piece, F.instr(piece, F.lit("\n")) + 1), END, 1)).alias("text")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain messages (conv_id, turn, role, text) and digest what the result says.

    Everything returned is read back from the formatted text and its loss
    mask: ``n_turns``, ``turns_sha256`` over role, line feed, text, line feed
    of each turn, ``loss_chars`` and ``loss_sha256`` over the text under the
    mask, and ``formatted_chars``.
    """
    done = format_conversations(messages.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    turns = read_turns(F.col("formatted"))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    read = done.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
