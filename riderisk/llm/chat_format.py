"""Training text from conversations with typed content parts.

A turn's content is an array of parts ``struct<kind, text, reference, units>``.
Text parts are written out; an image, audio or document part becomes an ordered
placeholder such as ``<|part_image|>``, its reference is recorded, and its size in
``units`` (image tiles, audio seconds, document pages) gives the number of
tokens that the placeholder expands to.  Everything is built from SQL functions.

Template of a turn: ``<|im_start|>role\\ntext<|im_end|>\\n``.  Wherever a text
contains ``<``, any number of backslashes and ``|``, it gets one more backslash,
so that no text can imitate a control string; reading takes one away again.
Neighbouring text parts are one text, so a control string can't be put together
from several either.  Roles and kinds are URL-encoded, which leaves ordinary names
as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART_TYPE = "array<struct<kind:string,text:string,reference:string,units:bigint>>"
START, END, PART = "<|im_start|>", "<|im_end|>", "<|part_"


def text_part(text: Column) -> Column:
    """Content of one text part, for tables that hold plain text; NULL is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text.cast("string"), F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(0).cast("bigint").alias("units")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _written(parts: Column) -> Column:
    """A turn's parts as they stand in the training text."""
    def add(so_far: Column, part: Column) -> Column:
        # ``last`` is the text since the last placeholder, not escaped yet.
        placeholder = F.concat(so_far["done"], escape(so_far["last"]), F.lit(PART), F.url_encode(part["kind"]), F.lit("|>"))
        return F.struct(F.when(_is_text(part), so_far["done"]).otherwise(placeholder).alias("done"),
                        F.when(_is_text(part), F.concat(so_far["last"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("last"))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("last")), add,
                       lambda whole: F.concat(whole["done"], escape(whole["last"])))


def _tokens(part: Column) -> Column:
    rate = F.lit(1)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["kind"] == kind, tokens).otherwise(rate)
    return (F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * rate).cast("bigint")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         content: str = "content", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation, its turns in order.

    Columns: the conversation's key; ``segments``, array of ``struct<text,
    in_loss>`` whose texts joined are the formatted conversation, with
    ``in_loss`` true exactly for what ``trained_role`` says; ``attachments``,
    array of ``struct<turn, kind, reference, tokens>`` in the order of the
    placeholders; ``attachment_tokens``, their sum.

    NULL roles and contents count as empty and an unknown kind takes one token a
    unit.  Turns with equal numbers are ordered by role and content and repeated
    rows are kept; a NULL conversation key makes a conversation of its own.
    """
    rows = turns.select(
        turns[conversation].alias(conversation),
        F.struct(turns[turn].alias("turn"), F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
                 F.coalesce(turns[content].cast(PART_TYPE), F.array().cast(PART_TYPE)).alias("parts")).alias("row"))
    gathered = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        segment(_written(t["parts"]), t["role"] == trained_role),
        segment(F.lit(END + "\n"), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(
        F.filter(t["parts"], lambda p: ~_is_text(p)),
        lambda p: F.struct(t["turn"].alias("turn"), p["kind"].alias("kind"), p["reference"].alias("reference"),
                           _tokens(p).alias("tokens")))))
    return gathered.select(
        conversation, segments.alias("segments"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def read_parts(written: Column) -> Column:
    """Array of ``struct<kind, text>`` read back from what a turn says; neighbouring texts are one part."""
    def part(kind: Column, text: Column) -> Column:
        return F.struct(kind.alias("kind"), text.alias("text"))

    def cut(piece: Column, i: Column) -> Column:
        # All pieces but the first start with a placeholder's kind.
        kind = F.url_decode(F.substring_index(piece, "|>", 1))
        text = part(F.lit("text"), unescape(F.when(i == 0, piece).otherwise(F.regexp_replace(piece, r"(?s)\A[^|]*\|>", ""))))
        return F.when(i == 0, F.array(text)).otherwise(F.array(part(kind, F.lit(None).cast("string")), text))

    return F.filter(F.flatten(F.transform(F.split(written, r"<\|part_"), cut)), lambda p: p["text"].isNull() | (p["text"] != ""))


def read_turns(formatted: Column) -> Column:
    """Array of ``struct<role, text, parts>`` read back from a formatted conversation.

    ``text`` is all that the turn's text parts say; ``parts`` is that of ``read_parts``.
    """
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda piece, i: i > 0)
    turns = F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.substring_index(piece, "\n", 1)).alias("role"),
        read_parts(F.regexp_extract(piece, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1)).alias("parts")))
    return F.transform(turns, lambda turn: F.struct(
        turn["role"].alias("role"), F.array_join(F.transform(turn["parts"], lambda p: F.coalesce(p["text"], F.lit(""))), "").alias("text"),
        turn["parts"].alias("parts")))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of what formatted conversations say, read back from their text and loss mask.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    ``loss_sha256`` the unescaped text under the mask with nothing between.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select(conversation, whole.alias("text"), learnt.alias("learnt"))
    read = read.select(conversation, "learnt", F.length("text").alias("n_chars"), read_turns(F.col("text")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("n_chars").cast("bigint").alias("formatted_chars"))
