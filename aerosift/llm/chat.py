"""Rebuild conversations from their event logs and format them for training.

A log holds what happened, not what was said in the end: answers arrive as
streamed pieces, messages are edited, answers are generated again.  Each
conversation's events are put in sequence and folded into its final messages,
which are then rendered with a template.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn is TURN, the role, HEAD_END, the text and TURN_END.
TURN, HEAD_END, TURN_END = "<turn ", ">\n", "</turn>\n"
# Inside texts and roles these strings are replaced, so that no text can end its turn.
# The escape sign comes first when escaping and last when reading back.
ESCAPES = (("␛", "␛e"), ("<turn ", "␛o"), ("</turn>", "␛c"))
ROLE_ESCAPES = (*ESCAPES, (">", "␛g"))


def _escape(text: Column, escapes=ESCAPES) -> Column:
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column, escapes=ESCAPES) -> Column:
    for plain, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id, message, role, text``.

    ``events`` has ``conv_id, seq, kind, message, role, text``, with ``kind`` one of

    - ``message``: a message begins, with ``role`` and ``text``;
    - ``delta``: ``text`` is added to the message;
    - ``edit``: ``text`` replaces the message's text so far;
    - ``regenerate``: the message's text so far is discarded, and what follows writes it anew.

    The last three concern message number ``message``, from 1, or the one begun
    last if that is null.  Events go by ``seq``, equal ones by kind, role and text.
    A conversation that does not begin with a ``message`` begins one all the same.
    Null texts and roles are empty.
    """
    order = Window.partitionBy("conv_id").orderBy("seq", F.col("kind") != "message", "kind", "role", "text")
    numbered = events.select(
        "conv_id", "kind", "message", "role", F.coalesce("text", F.lit("")).alias("text"), F.row_number().over(order).alias("n"))
    begins = (F.col("kind") == "message") | (F.col("n") == 1)
    latest = F.sum(begins.cast("int")).over(Window.partitionBy("conv_id").orderBy("n"))
    placed = numbered.select(
        "conv_id", F.when(begins, latest).otherwise(F.coalesce("message", latest)).cast("bigint").alias("message"),
        F.struct("n", (begins | F.col("kind").isin("edit", "regenerate")).alias("resets"), "text").alias("e"),
        F.when(begins, F.coalesce("role", F.lit(""))).alias("role"))
    folded = placed.groupBy("conv_id", "message").agg(
        F.max("role").alias("role"), F.sort_array(F.collect_list("e")).alias("e"),
        F.max(F.when(F.col("e.resets"), F.col("e.n"))).alias("since"))
    texts = F.transform(F.filter("e", lambda x: x.n >= F.coalesce("since", F.lit(0))), lambda x: x.text)
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(texts, "").alias("text"))


def format_conversations(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text for each conversation: ``conv_id, text, segments``.

    ``messages`` has ``conv_id, message, role, text``.  ``segments`` cuts ``text``
    into pieces with a flag ``loss``: a model learns to write the pieces where it
    is true, which are exactly the texts of ``learn_role``.  Each turn is rendered
    on its own; only the finished pieces of one conversation meet, since they are
    one value of the result.
    """
    rendered = messages.select(
        "conv_id", "message", F.concat(F.lit(TURN), _escape(F.col("role"), ROLE_ESCAPES), F.lit(HEAD_END)).alias("head"),
        _escape(F.col("text")).alias("body"), F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("loss"))
    turns = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "head", "body", "loss"))).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(TURN_END))), "").alias("text"),
        F.flatten(F.transform("turns", lambda t: F.array(
            piece(t.head, F.lit(False)), piece(t.body, t.loss), piece(F.lit(TURN_END), F.lit(False))))).alias("segments"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    turns = F.filter(F.split(text, TURN_END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        _unescape(F.regexp_extract(t, f"^{TURN}([^>]*){HEAD_END}", 1), ROLE_ESCAPES).alias("role"),
        _unescape(F.regexp_replace(t, f"^{TURN}[^>]*{HEAD_END}", "")).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that a model learns to write, one after the other and without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: _unescape(s.text)), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from their texts and loss flags.

    ``turns_sha256`` covers role, line end, text and line end of each turn, and
    ``loss_sha256`` the text under the loss.
    """
    whole = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return formatted.select(
        "conv_id", (F.size(F.split("text", TURN_END)) - 1).cast("bigint").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"), F.char_length(learned_text(F.col("segments"))).cast("bigint").alias("loss_chars"),
        F.sha2(learned_text(F.col("segments")), 256).alias("loss_sha256"),
        F.char_length("text").cast("bigint").alias("formatted_chars"))
