"""Encoding, token files, counts and packing against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerosift.llm import encoding, packing, token_counts, token_files
from aerosift.llm.encoding import TextEncoder, tokenizer_spec

ODD = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "a   b", "a\nb", "a\n\nb", "a\n\n\nb", "a \nb", "a\n b", "a \n b\n", "\n\n", "x\n\n",
    "don't we'll I'd'", "it''s 's", "foo,bar.", "foo.", "foo...", "3.14, 15.", "Ünïcode É.", "ΑΣ ΟΔΟΣ. ςσ", "İstanbul", "á é.",
    "a\tb\r\nc", "a\x0bb\x1cc \x1c d\x1f", "x\xa0y", " x 　y ", "a\x85b", "<|endoftext|>", "a<|endoftext|>b <|startoftext|> c",
    "<|endoftext|>.", "日本語のテキスト。 漢字, かな.", "नमस्ते दुनिया.", "👩‍👩‍👧 😀,", "word" * 400, "ﬁ ﬀ.", "\x00 \x01.", "ſ K", " .", " ,a", "a .", "٣٤.",
    "foo***", "foo.###", "foo)'s", "foo'", "foo_bar_", "foo&&'d", "FOO!", "ΑΣ!", "İS.", "ÉÑ ŒŸ", "K-Å", "ǅ Ǆ.", "´a` `b´", "<|endoftext|>!!", "ab<|",
]


def _texts():
    rnd = random.Random(4)
    letters = "abcdefghij ÉÜñ.,'\n -12\t日́"
    return ODD + ["".join(rnd.choices(letters, k=rnd.randint(1, 80))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_library(name):
    spec = tokenizer_spec(name)
    encoder, library = TextEncoder(spec), Tokenizer.from_str(spec)
    texts = _texts()
    for _ in range(2):  # the second time everything is looked up
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_counts_equal_library_at_every_chunk_size():
    spec = tokenizer_spec("word_bpe_49k.json")
    library, transducer = Tokenizer.from_str(spec), token_counts.CountingTransducer(TextEncoder(spec))
    texts = _texts()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert transducer.count(texts) == want
    for size in (1, 3, 17, 1000):
        assert transducer.count(texts, size) == want
    with pytest.raises(ValueError):
        token_counts.CountingTransducer(TextEncoder(tokenizer_spec("byte_bpe_50k.json")))


def test_words_stay_right_when_the_table_is_full(monkeypatch):
    """Words are forgotten, taken back and learned again."""
    monkeypatch.setattr(encoding, "_TABLE_SIZE", 50)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        spec = tokenizer_spec(name)
        encoder, library = TextEncoder(spec), Tokenizer.from_str(spec)
        for text in _texts() + _texts()[::-1]:
            assert encoder.encode([text])[0].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def _documents(spark):
    rows = [(i * 7 % 2003 - 5, t, "x") for i, t in enumerate(_texts())] + [(5000, "long text, " * 30_000, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(5), dict(r[:2] for r in rows)


def test_count_tokens(spark):
    docs, texts = _documents(spark)
    library = Tokenizer.from_str(tokenizer_spec("word_bpe_49k.json"))
    got = token_counts.count_tokens(docs, tokenizer_spec("word_bpe_49k.json"), limit=20).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20)


def test_token_files_round_trip(spark, tmp_path):
    docs, texts = _documents(spark)
    spec = tokenizer_spec("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    token_files.write_token_files(docs, spec, 1, str(tmp_path / "t"))
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    token_files.write_token_files(docs.where("false"), spec, 1, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    odd = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id bigint, text string")
    token_files.write_token_files(odd, spec, 1, str(tmp_path / "odd"))
    assert sorted((r.doc_id or 0, r.start) for r in token_files.read_token_files(spark, str(tmp_path / "odd")).collect()) \
        == [(0, 0), (1, 2), (1, 4)]


def _best_fit(lengths, capacity):
    """Best-fit decreasing, one document at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


def test_plan_is_best_fit_decreasing():
    rnd = random.Random(9)
    for capacity in (1, 7, 16, 100):
        for _ in range(60):
            lengths = [rnd.randint(1, capacity) for _ in range(rnd.randint(0, 80))]
            plan = packing.plan_sequences({x: lengths.count(x) for x in set(lengths)}, capacity)
            used = {}
            for k, (length, rank, per, first, offset) in enumerate(plan.tolist()):
                later = plan[k + 1:][plan[k + 1:, 0] == length]
                last = int(later[0, 1]) if len(later) else lengths.count(length)
                for nth in range(last - rank):
                    assert used.get(first + nth // per, 0) == offset + nth % per * length
                    used[first + nth // per] = offset + nth % per * length + length
            assert sorted(capacity - u for u in used.values()) == _best_fit(lengths, capacity)


def test_packed_documents(spark):
    docs, texts = _documents(spark)
    spec = tokenizer_spec("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rows = packing.pack_documents(docs, spec, 2, 64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64))) and sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 64 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(by_sequence) == len(_best_fit([r.length for r in rows], 64))
    assert packing.pack_documents(docs.where("false"), spec, 2).count() == 0
