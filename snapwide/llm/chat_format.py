"""Conversations as one training text each, with attachments and a loss mask.

A turn's content is a list of typed parts. A visitor turns each part into text:
text parts are escaped, and images, audio and documents become numbered
placeholders, for which their reference and the number of tokens that they will
expand to are recorded. The template is

    <turn ROLE>CONTENT</turn>

with a line break after each turn. In texts, a template mark gets a backslash
after its first character (``<\\/turn>``), and one that has backslashes there
already gets one more. So no text can end a turn, and reading back is exact.

Everything is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One part of a turn. ``size`` is the number of tokens of an image's tiles,
#: an audio's seconds or a document's pages, by type.
PART = "struct<type:string,text:string,ref:string,size:double>"
_MARKS = "/?turn|image |audio |document |attachment "
LOSS_SPANS = "array<struct<start:long,length:long>>"


def escape(text: Column) -> Column:
    """``text`` without template marks."""
    return F.regexp_replace(text, rf"<(\\*(?:{_MARKS}))", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"<\\(\\*(?:{_MARKS}))", "<$1")


class PartVisitor:
    """How parts of each type are written and how many tokens they expand to.

    A part is visited by the method named after its type; one of any other type
    by ``attachment``. Override a method, or set the rates, to suit a model."""

    attachments = ("image", "audio", "document")

    def __init__(self, tokens_per_tile: int = 256, tokens_per_second: int = 25, tokens_per_page: int = 1024):
        self.rates = {"image": tokens_per_tile, "audio": tokens_per_second, "document": tokens_per_page}

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def attachment(self, kind: str, part: Column, number: Column) -> Column:
        return F.concat(F.lit(f"<{kind} "), number.cast("string"), F.lit(">"))

    def tokens(self, kind: str, part: Column) -> Column:
        return F.ceil(F.coalesce(part["size"], F.lit(1.0)) * self.rates.get(kind, 1)).cast("long")

    def _by_type(self, part: Column, visit) -> Column:
        chosen = None
        for kind in self.attachments:
            test, value = part["type"] == kind, visit(kind)
            chosen = F.when(test, value) if chosen is None else chosen.when(test, value)
        return chosen.otherwise(visit("attachment"))

    def visit(self, part: Column, number: Column) -> Column:
        """The part as template text; ``number`` counts attachments."""
        return F.when(is_text(part), self.text(part)).otherwise(
            self._by_type(part, lambda kind: self.attachment(kind, part, number)))

    def expanded(self, part: Column) -> Column:
        """The number of tokens that an attachment's placeholder stands for."""
        return self._by_type(part, lambda kind: self.tokens(kind, part))


def is_text(part: Column) -> Column:
    """Whether a part is text; so is a part without a type."""
    return F.coalesce(part["type"], F.lit("text")) == "text"


def text_part(text: str | Column) -> Column:
    """The content of a turn that has text alone."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("type"), column.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("size")))


def format_chats(turns: DataFrame, content: Column, visitor: PartVisitor | None = None,
                 trained_roles: tuple[str, ...] = ("assistant",), conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role") -> DataFrame:
    """One row per conversation.

    ``content`` is each turn's array of :data:`PART`. Returns the conversation's
    id, ``formatted``, ``loss_spans`` (characters of ``formatted``, from 0, that
    are to be learned: the content of ``trained_roles``) and ``attachments`` in
    order (number, type, ref, tokens).

    Turns are ordered by number, then role and content, so ties and repeated
    rows keep a fixed order, and none is dropped. A missing role, text or
    content counts as empty. Turns without an id form one conversation. Two text
    parts in a row are set on lines of their own. Other columns are ignored."""
    visitor = visitor or PartVisitor()
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(content, F.array().cast(f"array<{PART}>")).alias("parts"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "parts")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)

    def so_far(column: Column) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    def attached(parts: Column) -> Column:
        return F.filter(parts, lambda part: ~is_text(part))

    def write(part: Column, place: Column) -> Column:
        after_text = (place > 0) & is_text(part) & is_text(F.get("parts", place - 1))
        number = F.col("attached_before") + F.size(attached(F.slice("parts", F.lit(1), place + 1)))
        return F.concat(F.when(after_text, F.lit("\n")).otherwise(F.lit("")), visitor.visit(part, number))

    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">"))
    rows = (rows.withColumns({"place": F.row_number().over(order), "attached_before": so_far(F.size(attached(F.col("parts"))))})
            .withColumn("body", F.array_join(F.transform("parts", write), ""))
            .withColumn("head", head)
            .withColumn("start", so_far(F.length("head") + F.length("body") + len("</turn>\n"))))
    span = F.when(F.col("role").isin(*trained_roles), F.struct(
        (F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    listed = F.transform(attached(F.col("parts")), lambda part, k: F.struct(
        (F.col("attached_before") + k + 1).alias("number"), part["type"].alias("type"), part["ref"].alias("ref"),
        visitor.expanded(part).alias("tokens")))
    chats = rows.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit("</turn>\n")).alias("text"), span.alias("span"), listed.alias("listed")))).alias("turns"))
    return chats.select(F.col("conv").alias(conv_col), F.array_join("turns.text", "").alias("formatted"),
                        F.filter("turns.span", lambda x: x.isNotNull()).cast(LOSS_SPANS).alias("loss_spans"),
                        F.flatten("turns.listed").alias("attachments"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation as an array of (role, text).
    Placeholders stay in the text as they are."""
    turns = F.split(formatted, "</turn>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        F.url_decode(F.substring_index(F.substring(turn, len("<turn ") + 1, 1 << 30), ">", 1)).alias("role"),
        unescape(F.substring(turn, F.locate(">", turn) + 1, F.lit(1 << 30))).alias("text")))


def trained_text(formatted: str = "formatted", loss_spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(F.substring(
        F.col(formatted), (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
