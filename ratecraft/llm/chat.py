"""Format conversations of typed content parts as training text.

Each turn is a list of parts: text, or a reference to an image, audio clip or
document.  The parts are visited in order and flattened to text, where an
attachment becomes a placeholder; its reference and the number of
tokens it will expand to are recorded beside the text.

    <|turn|>role<|text|>content<|end|>

Control strings inside roles and texts are escaped by a backslash after their
first character, so content can't open or close a turn, here or in a template
that uses other common markers; ``read_turns`` takes the backslash out again.
A conversation becomes one string, so it must fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<type:string,text:string,ref:string,units:double>"

#: Tokens per unit of each attachment type: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

#: What follows the first character of a control string: <|, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash inside every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def text_part(text: Column) -> Column:
    """A list of parts that holds one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("double").alias("units")))


def _visit(parts: Column) -> Column:
    """Flatten one turn: its text with placeholders, and its attachments in order."""
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<type:string,ref:string,tokens:bigint>>").alias("attachments"))
    per_unit = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))

    def visit(done: Column, part: Column) -> Column:
        tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * F.coalesce(F.try_element_at(per_unit, part["type"]), F.lit(0)))
        attachment = F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("bigint").alias("tokens"))
        is_text = F.coalesce(part["type"], F.lit("text")) == "text"
        holder = F.concat(F.lit("<|part "), escape(part["type"]), F.lit("|>"))
        return F.struct(F.concat(done["text"], F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(holder)).alias("text"),
                        F.when(is_text, done["attachments"]).otherwise(F.concat(done["attachments"], F.array(attachment))).alias("attachments"))

    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART}>")), start, visit)


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments, attachment_tokens.

    ``turns`` has conv_id, turn, role and parts (an array of ``PART``).  Turns
    stand by number, NULL first; ties by role and text, and repeated rows stay.
    A NULL role or text is empty; rows with a NULL conv_id are one
    conversation.  loss_spans are the stretches of ``formatted``, in code
    points from 0, that training should learn: the contents of ``learn_role``."""
    flat = turns.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"), _visit(F.col("parts")).alias("said"))
    row = F.struct("turn", "role", F.col("said.text").alias("text"), F.col("said.attachments").alias("attachments"))
    chats = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    spans = "array<struct<start:int,size:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def measure(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["role"]) + len(TURN + TEXT)
        span = F.array(F.struct(begin.alias("start"), F.length(t["text"]).alias("size")))
        return F.struct((begin + F.length(t["text"]) + len(END)).alias("at"),
                        F.when(t["role"] == learn_role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    tokens = F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
    return chats.select("conv_id", F.array_join(pieces, "").alias("formatted"), F.aggregate("turns", start, measure, lambda d: d["spans"]).alias("loss_spans"),
                        attachments.alias("attachments"), tokens.alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from the formatted text."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(unescape(F.substring_index(t, TEXT, 1)).alias("role"),
                                                unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["size"]))), "")
