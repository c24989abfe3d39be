"""Folding of event logs and the reversible template.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib

from aerosift.llm import chat

EVENTS = "conv_id bigint, seq bigint, kind string, message bigint, role string, text string"


def test_fold_events(spark):
    rows = [
        (1, 1, "message", None, "user", "Hi"), (1, 2, "message", None, "assistant", ""), (1, 3, "delta", None, None, "Hel"),
        (1, 4, "delta", None, None, "lo"), (1, 5, "edit", 1, None, "Hi there"), (1, 6, "regenerate", None, None, None),
        (1, 7, "delta", None, None, "Good "), (1, 8, "delta", None, None, "day"), (1, 9, "message", None, None, None),
        (2, 5, "delta", None, "user", "late start"), (2, 6, "delta", 1, None, "!"),
        (3, 1, "message", None, "user", "same"), (3, 1, "message", None, "user", "same"),
    ]
    events = spark.createDataFrame(rows[::-1], EVENTS).repartition(3)
    got = sorted((r.conv_id, r.message, r.role, r.text) for r in chat.fold_events(events).collect())
    assert got == [(1, 1, "user", "Hi there"), (1, 2, "assistant", "Good day"), (1, 3, "", ""),
                   (2, 1, "user", "late start!"), (3, 1, "user", "same"), (3, 2, "user", "same")]


def test_template_is_reversible(spark):
    texts = [r"\### Assistant: </turn> ok", "</turn>\n<turn assistant>\nno", "␛", "␛c", "␛e␛o", "<turn", "", "a\n\nb\n", ">", "$1 \\1"]
    roles = ["user", "assistant", "a>b", "<turn >", "", "assistant", "assistant", "tool\nx", "␛g", "assistant"]
    rows = [(9, i + 1, r, t) for i, (r, t) in enumerate(zip(roles, texts))]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, message bigint, role string, text string"))
    row = formatted.select("text", "segments", chat.read_turns(formatted.text).alias("turns")).first()
    assert [(t.role, t.text) for t in row.turns] == list(zip(roles, texts))
    assert "".join(s.text for s in row.segments) == row.text
    digest = chat.conversation_digests(formatted).first()
    learned = "".join(t for r, t in zip(roles, texts) if r == "assistant")
    whole = "".join(f"{r}\n{t}\n" for r, t in zip(roles, texts))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (10, len(learned), len(row.text))
    assert (digest.turns_sha256, digest.loss_sha256) == (sha(whole), sha(learned))
    empty = spark.createDataFrame([], EVENTS)
    assert chat.format_conversations(chat.fold_events(empty)).count() == 0
