"""Rebuild conversations from their event logs and render them for training.

A chat system logs what happens, not what was finally said: messages stream in
as deltas, users edit them and answers are generated anew.  Each message is
folded from its events in order of sequence, and each conversation is rendered
with turn markers.  Control strings inside texts are escaped, so a text can
neither end its turn nor start another, and rendering can be undone exactly.
Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Event kinds: more text for a message, its text replaced, and its text discarded.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What common chat templates treat as control strings, without the opening bracket.
_CONTROL = r"(\|[A-Za-z0-9_]*\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the opening bracket of every control string, escaped or not."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of a log.

    The log has ``conv_id``, ``seq``, ``message`` (its number in the
    conversation), ``role``, ``kind`` and ``text``.  A message is the last edit
    or the first delta after the last regeneration, with all deltas that follow.
    Its role is that of its first event.  Null texts are empty; events of equal
    ``seq`` are ordered by kind and text; events of an unknown or null kind count
    only as a sign that the message exists.
    """
    by_message = Window.partitionBy("conv_id", "message")
    order = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), order)).over(by_message)
    current = F.col("kind").isin(DELTA, EDIT) & F.coalesce(F.col("event") >= F.col("restart"), F.lit(True))
    return events.withColumn("event", order).withColumn("restart", restart) \
        .groupBy("conv_id", "message").agg(
            F.min(F.struct("event", "role"))["role"].alias("role"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.when(current, F.col("event")))),
                                     lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, pieces)``: each conversation as pieces of text, with a ``loss`` flag on each.

    The pieces joined end to end are the formatted conversation; those with the
    flag are the assistant's texts, which training learns from.  Roles are
    percent-encoded, which leaves plain names as they are.  Null roles and texts
    are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    pieces = F.array(*(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in (
        (head, F.lit(False)), (escape(text), role == "assistant"), (F.lit(TURN_END), F.lit(False)))))
    turn = F.struct("message", F.struct(role, text), pieces.alias("pieces"))
    return messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["pieces"])).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def parse(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.filter(F.split(conversation, r"<\|im_end\|>\n"), lambda t: t != "")
    body = len(TURN_START) + 1
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring(F.substring_index(t, "\n", 1), body, 1 << 30)).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text")))


def conversations(events: DataFrame) -> DataFrame:
    """Fold an event log and render its conversations; no events give no rows."""
    return render(fold_events(events))
