"""Chat formatting: every assistant turn becomes a training example of its own.

An example is the conversation up to and including one assistant turn, in one
string of marked turns::

    <|im_start|>role
    text<|im_end|>

Only the reply's own text is trainable; ``loss_start`` and ``loss_end`` bound
it in code points.  A conversation that does not end with an assistant turn
also gives one example of all its turns with an empty trainable span, so no
turn is lost.

Markers inside texts are escaped by one backslash between ``<`` and ``|``
(``<|`` to ``<\\|``, ``<\\|`` to ``<\\\\|`` and so on), which ``unescape`` takes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_replies(conversations: DataFrame) -> DataFrame:
    """One row per training example: ``conv_id, example, formatted, loss_start, loss_end, complete``.

    ``conversations`` holds one row per turn (``conv_id, turn, role, text``).
    Turns are taken by ``turn``, then role and text; repeated rows stay; null
    turns come first.  Null roles and texts count as empty, a null ``conv_id``
    is a conversation of its own.  ``complete`` marks the example that holds
    every turn of its conversation.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    pieces = whole.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"]).alias("roles"),
        F.transform("turns", lambda t: F.concat(
            F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))).alias("heads"),
        F.transform("turns", lambda t: escape(t["text"])).alias("bodies"),
    ).select(
        "conv_id", "roles", "heads", "bodies",
        F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END + "\n"))).alias("marked"))
    last = F.size("roles")
    examples = pieces.select(
        "conv_id", "roles", "heads", "bodies", "marked",
        F.explode(F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("roles", i) == "assistant") | (i == last))).alias("example"))
    before = F.array_join(F.slice("marked", F.lit(1), F.col("example") - 1), "")
    reply = F.element_at("roles", F.col("example")) == "assistant"
    built = examples.select(
        "conv_id", "example", (F.col("example") == last).alias("complete"), reply.alias("is_reply"),
        before.alias("before"), F.element_at("heads", F.col("example")).alias("head"),
        F.element_at("bodies", F.col("example")).alias("body"))
    start = F.length("before") + F.length("head")
    return built.select(
        "conv_id", "example", F.concat("before", "head", "body", F.lit(END + "\n")).alias("formatted"),
        start.alias("loss_start"), F.when(F.col("is_reply"), start + F.length("body")).otherwise(start).alias("loss_end"),
        "complete")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break for
    each turn) come from the complete example; ``loss_chars`` and
    ``loss_sha256`` from the trainable text of all examples in order;
    ``formatted_chars`` is their total length.
    """
    turns = F.when(F.col("complete"), read_turns(F.col("formatted")))
    read = examples.select(
        "conv_id", "example", F.length("formatted").cast("long").alias("chars"), turns.alias("turns"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))).alias("reply"))
    parts = read.select(
        "conv_id", "example", "chars", "reply", F.size("turns").cast("long").alias("n"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("digest"))
    total = parts.groupBy("conv_id").agg(
        F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "").alias("loss"))
    return total.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
