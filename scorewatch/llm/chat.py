"""Chat formatting that can be read back: a grammar for conversations, its parser, and escapes.

A turn is written ``<s>role[INST]text</s>``.  A conversation is first written as it is and parsed
again; where that fails or doesn't give back the same turns, a role or text holds control strings,
and these are escaped with a backslash after their first character.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SPLIT, CLOSE = "<s>", "[INST]", "</s>"
# A control string of the grammar, or its closing form, with any number of escapes.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
# The same without an escape, which no role or text may hold once it is written.
BARE = r"[<\[](/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every control string."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"(\\*)\\"), "$1$2$3")


def write(turns: Column) -> Column:
    """The formatted conversation of an array of ``(role, text)``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t.role, F.lit(SPLIT), t.text, F.lit(CLOSE))), "")


def written_parts(formatted: Column) -> Column:
    """The roles and texts as written, found by the first control string that can follow."""
    turns = F.split(formatted, CLOSE, -1)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), SPLIT, 1).alias("role"),
            F.when(F.instr(t, SPLIT) > 0, F.substr(t, F.instr(t, SPLIT) + len(SPLIT))).otherwise("").alias("text"),
        ),
    )


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, without escapes; NULL if a role or text holds a
    control string that isn't escaped."""
    parts = written_parts(formatted)
    plain = F.transform(parts, lambda t: F.struct(unescape(t.role).alias("role"), unescape(t.text).alias("text")))
    return F.when(~F.exists(parts, lambda t: t.role.rlike(BARE) | t.text.rlike(BARE)), plain)


def trained_spans(formatted: Column, role: str) -> Column:
    """The loss mask: 0-based ``start`` and ``length`` in characters of every text of ``role``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state.at + len(OPEN) + F.char_length(turn.role) + len(SPLIT)
        length = F.char_length(turn.text)
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        spans = F.when(unescape(turn.role) == role, F.concat(state.spans, span)).otherwise(state.spans)
        return F.struct((begin + length + len(CLOSE)).alias("at"), spans.alias("spans"))

    return F.aggregate(written_parts(formatted), start, step, lambda state: state.spans)


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn in any order.  NULL
    roles and texts count as empty, and all turns without a ``conv_id`` are one conversation.  Turns with the same number, and repeated rows, all stay, in
    the order of role and text; a NULL number comes first.  Fails rather than write a conversation
    that can't be read back.  An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    source = gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
    plain = source.withColumn("plain", write(F.col("turns")))
    escaped = F.transform("turns", lambda t: F.struct(escape(t.role).alias("role"), escape(t.text).alias("text")))
    formatted = F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain")).otherwise(write(escaped))
    checked = plain.withColumn("formatted", formatted).withColumn(
        "formatted",
        F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
            F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.col("conv_id").cast("string"))).cast("string")
        ),
    )
    return checked.select("conv_id", "formatted", trained_spans(F.col("formatted"), trained_role).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests."""
    turns = parse(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = masked_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
