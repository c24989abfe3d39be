"""Exact token counts with a counting transducer whose chunk maps compose.

The transducer reads a text and emits numbers of tokens.  Its state is the word
begun since the last white space.  The transition that ends a word emits the
word's token count, which is taken from the tokenizers library when that
transition is first needed and kept.

A chunk of text maps the state before it to the state after it and a count,
and the maps of neighbouring chunks compose associatively.  So the chunks of all
texts are read independently, and the maps of each text are combined in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.encoding import Learned, PieceTable, TextEncoder, encoder_for, split_words

CHUNK_CHARS = 1 << 16
_SLICE_CHARS = 2_000_000


class ChunkMap(NamedTuple):
    """What a chunk does: ``head`` ends the word begun before it, ``tokens`` come from the
    words inside, and ``tail`` is begun.  ``tail`` is None if no word can end in the chunk."""

    head: str
    tokens: int
    tail: str | None


class CountingTransducer:
    """Counts tokens for a tokenizer that drops white space."""

    def __init__(self, encoder: TextEncoder):
        if encoder.keeps_space:
            raise ValueError("the tokenizer must drop white space")
        self.encoder = encoder
        self.emits = PieceTable()

    def _emitted(self, texts: list[list[str]]) -> list[int]:
        """The tokens that the transitions at the ends of these words emit, added up for each list."""
        width = self.encoder.dtype.itemsize
        with Learned(self.encoder, self.emits, texts, keep=lambda ids: len(ids) // width) as tokens:
            return [sum(map(tokens, words)) for words in texts]

    def chunk_maps(self, chunks: list[str]) -> list[ChunkMap]:
        ends, inside = [], []
        for chunk in chunks:
            words = split_words(chunk)
            if words == [chunk]:
                ends.append((chunk, None))
                words = []
            else:
                ends.append(("" if _is_white(chunk[0]) else words.pop(0), "" if _is_white(chunk[-1]) else words.pop()))
            inside.append(words)
        return [ChunkMap(head, tokens, tail) for (head, tail), tokens in zip(ends, self._emitted(inside))]

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self._emitted([[a.tail + b.head]])[0] + b.tokens, b.tail)

    def _whole(self, maps: list[ChunkMap]) -> ChunkMap:
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2:]
        return maps[0] if maps else ChunkMap("", 0, None)

    def count(self, texts: list[str | None], chunk_chars: int = CHUNK_CHARS) -> list[int]:
        """The number of tokens of each whole text; a null has none."""
        maps: list[list[ChunkMap]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        size = 0

        def read() -> None:
            for (i, _), found in zip(waiting, self.chunk_maps([chunk for _, chunk in waiting])):
                maps[i].append(found)
            waiting.clear()

        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), chunk_chars):
                waiting.append((i, text[at:at + chunk_chars]))
                size += len(waiting[-1][1])
                if size > _SLICE_CHARS:
                    read()
                    size = 0
        read()
        whole = [self._whole(m) for m in maps]
        ends = self._emitted([[word for word in (m.head, m.tail) if word] for m in whole])
        return [m.tokens + n for m, n in zip(whole, ends)]


def _is_white(char: str) -> bool:
    return not split_words(char)


@lru_cache(maxsize=2)
def _transducer_for(spec: str) -> CountingTransducer:
    return CountingTransducer(encoder_for(spec))


def count_tokens(documents: DataFrame, spec: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    Counts equal the library's for the tokenizer file text ``spec``, without
    added special tokens.  A null text has no bytes and no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer_for(spec)
        for batch in batches:
            counts = pa.array(transducer.count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), F.col("text").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint") \
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
