"""Chat formatting: conversations rebuilt from their event logs, rendered with turn marks and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNED_ROLE = "assistant"
#: Events that void what their message said before.
RESTARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """Puts a backslash into every ``<|``, so that no control string is left; ``unescape`` takes it out again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def turn_events(turns: DataFrame) -> DataFrame:
    """The event log of finished conversations (conv_id, turn, role, text): one ``delta`` per row.

    Rows of one turn, repeated rows included, stay separate messages, ordered by role and text.
    """
    tied = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    message = F.struct(F.col("turn").cast("long").alias("turn"), F.row_number().over(tied).alias("copy"))
    return turns.select("conv_id", message.alias("message"), F.lit(0).cast("long").alias("seq"),
                        F.lit("delta").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of logs (conv_id, message, seq, kind, role, text).

    ``message`` orders the messages of a conversation and ``seq`` its events. A ``delta`` appends its
    text; an ``edit`` replaces the message's text with its own; ``regenerate`` does too, usually with
    none, and deltas follow. Both also void the later messages begun before them, which answered the
    old text. An event delivered twice counts once; a null text is empty; other kinds act as deltas;
    a message's role is that of its last event that names one, or empty.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    restarts = F.filter("log", lambda e: e["kind"].isin(*RESTARTS))
    current = F.filter("log", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (log.withColumn("restart", F.array_max(F.transform(restarts, lambda e: e["seq"])))
            .select("conv_id", "message", "restart", F.col("log")[0]["seq"].alias("begun"),
                    F.coalesce(F.element_at(F.filter(F.concat(F.array(F.lit("")), F.transform(
                        "log", lambda e: e["role"])), lambda r: r.isNotNull()), -1), F.lit("")).alias("role"),
                    F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"))
            .withColumn("voided", F.max("restart").over(earlier))
            .where(F.col("voided").isNull() | (F.col("voided") < F.col("begun")))
            .select("conv_id", "message", "role", "text"))


def render(messages: DataFrame) -> DataFrame:
    """Adds ``formatted``, the marked and escaped turn, and ``loss_from`` and ``loss_length``, the part of it
    to learn from (from 0, in code points): an assistant's text without marks. A conversation's turns,
    joined in order, are its training text."""
    header = F.concat(F.lit(START), F.replace(escape("role"), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    body = escape("text")
    return messages.select(
        "conv_id", "message", F.concat(header, body, F.lit(f"{END}\n")).alias("formatted"),
        F.length(header).alias("loss_from"),
        F.when(F.col("role") == LEARNED_ROLE, F.length(body)).otherwise(0).alias("loss_length"))


def parse(rendered: DataFrame) -> DataFrame:
    """Reads role, text and the text under the loss mask back from rendered turns."""
    inner = F.expr(f"substring(formatted, {len(START) + 1}, length(formatted) - {len(START) + len(END) + 1})")
    role = F.substring_index(inner, "\n", 1)
    learned = F.expr("substring(formatted, loss_from + 1, loss_length)")
    return rendered.select(
        "conv_id", "message", "formatted", unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(inner, F.length(role) + 2, F.length(inner))).alias("text"),
        unescape(learned).alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and returns lengths and digests per conversation of what
    the formatted text gives back. Only the digests need a conversation's text in one row."""
    parsed = parse(render(fold_events(turn_events(turns))))
    turn = F.struct("message", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"), "learned")
    joined = lambda field: F.array_join(F.transform("turns", lambda t: t[field]), "")
    return (parsed.groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"),
                 F.sum(F.length("learned")).cast("long").alias("loss_chars"),
                 F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(joined("turn"), 256).alias("turns_sha256"), "loss_chars",
                    F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars"))
