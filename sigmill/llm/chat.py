"""Chat conversations with typed content parts as one training string each.

A message holds an ordered list of parts: text, image, audio or document. Each
part is flattened to its text or to a placeholder; what a placeholder stands
for is listed beside the string with the tokens it expands to. Control strings
have the form ``<|name|>``. Inside texts and roles every ``<|`` is written
``<||``, which no control string contains, so the string can be read back
exactly. Assistant texts are under the loss mask, given as character spans.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PARTS = ("array<struct<kind:string, text:string, ref:string, width:int, height:int, "
         "seconds:double, pages:int>>")
IMAGE_PATCH, AUDIO_TOKENS_PER_SECOND, DOCUMENT_TOKENS_PER_PAGE = 28, 25, 800


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_parts(text: Column) -> Column:
    """A message of one text part; null is an empty text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"))).cast(
        "array<struct<kind:string, text:string>>")


def _full_parts(parts: Column) -> Column:
    """Parts of plain texts, widened to all fields."""
    null = F.lit(None)
    return F.transform(parts, lambda p: F.struct(
        p["kind"].alias("kind"), p["text"].alias("text"), null.cast("string").alias("ref"),
        null.cast("int").alias("width"), null.cast("int").alias("height"),
        null.cast("double").alias("seconds"), null.cast("int").alias("pages")))


def message_parts(text: Column) -> Column:
    """The ``parts`` column of a table whose messages are plain texts."""
    return _full_parts(text_parts(text)).cast(PARTS)


def _body(parts: Column) -> Column:
    """A message as it stands in the string; a part of an unknown kind is its text.

    Texts that follow each other are joined before they are escaped, so that a
    control string spread over two of them is escaped as well.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    placeholder = lambda part: F.concat(F.lit("<|"), part["kind"], F.lit("|>"))

    def add(seen: Column, part: Column) -> Column:
        file = F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))
        return F.struct(
            F.when(file, F.concat(seen["done"], escape(seen["open"]), placeholder(part))).otherwise(seen["done"]).alias("done"),
            F.when(file, F.lit("")).otherwise(F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))).alias("open"))

    return F.aggregate(parts, start, add, lambda seen: F.concat(seen["done"], escape(seen["open"])))


def _tokens(part: Column) -> Column:
    """Tokens that a placeholder expands to; missing measures count as one unit."""
    patches = lambda side: F.ceil(F.coalesce(side, F.lit(1)) / IMAGE_PATCH)
    return (F.when(part["kind"] == "image", patches(part["width"]) * patches(part["height"]))
            .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * AUDIO_TOKENS_PER_SECOND))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * DOCUMENT_TOKENS_PER_PAGE).cast("long"))


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Return one row per conversation: its id, formatted, loss_spans and attachments.

    ``messages`` has the conversation's id, turn, role and parts. Messages are
    ordered by turn, ties by role and content; repeated rows are repeated
    messages. A null role or part list is empty. loss_spans lists (start,
    length) in characters, start from 0, one for each assistant message.
    attachments lists (message, part, kind, ref, tokens) in order. Messages
    with a null conversation id form one conversation. Other columns are
    ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    flat = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        _body(parts).alias("body"),
        F.transform(F.filter(F.transform(parts, lambda p, i: F.struct(p.alias("p"), i.alias("i"))),
                             lambda x: x["p"]["kind"].isin("image", "audio", "document")),
                    lambda x: F.struct(x["i"].alias("part"), x["p"]["kind"].alias("kind"), x["p"]["ref"].alias("ref"),
                                       _tokens(x["p"]).alias("tokens"))).alias("files"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    flat = flat.withColumn("head", head).withColumn("line", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flat = (flat.withColumn("message", F.row_number().over(order) - 1)
            .withColumn("start", F.coalesce(F.sum(F.char_length("line")).over(before), F.lit(0)) + F.char_length("head")))
    rows = flat.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "message", "role", "line", "start", F.char_length("body").alias("length"), "files"))).alias("m"))
    return rows.select(
        F.col("conversation").alias(conversation),
        F.concat_ws("", F.transform("m", lambda x: x["line"])).alias("formatted"),
        F.transform(F.filter("m", lambda x: x["role"] == "assistant"),
                    lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("m", lambda x: F.transform(x["files"], lambda f: F.struct(
            x["message"].alias("message"), f["part"].alias("part"), f["kind"].alias("kind"),
            f["ref"].alias("ref"), f["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """(role, text) of every message, read back from the formatted string.

    Placeholders stay in the text as they are.
    """
    lines = F.split(formatted, r"<\|end\|>")
    lines = F.slice(lines, 1, F.size(lines) - 1)
    split = F.transform(lines, lambda x: F.split(F.substring(x, F.lit(len(TURN) + 1), F.char_length(x)), r"<\|says\|>"))
    return F.transform(split, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))))
