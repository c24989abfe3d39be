"""Token ids of whole texts through the tokenizers library, once for each different word.

Most words of a corpus are repeats, and the library takes several microseconds
for each.  A text is cut where white space begins, a place that no token of the
supported tokenizers crosses; each different piece is encoded by the library once
in a while and looked up from then on.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property; Python's own notion has four more.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[^{WHITE}]+")
_PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_NOT_WHITE = "\x1c\x1d\x1e\x1f"
_UNUSUAL_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# An apostrophe can begin a contraction, which has tokens of its own.
_PUNCTUATION = "".join(c for c in string.punctuation if c != "'")
_LATIN_END = "\u0250"
# How byte-level vocabularies write a space, and others the end of a word.
_SPACE, _WORD_END = "\u0120", "</w>"
_TABLE_SIZE = 300_000
_LONG_PIECE = 100
_BATCH_PIECES = 20_000
_SLICE_CHARS = 2_000_000


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file of ``folder``, which defaults to ``TOKENIZER_DIR``.

    Jobs read the file where they are planned and send its text along, so
    executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder_for(spec: str) -> TextEncoder:
    """This process's encoder for a tokenizer, with what it has learned so far."""
    return TextEncoder(spec)


def split_words(text: str) -> list[str]:
    """The runs of a text between white space."""
    if any(c in text for c in _NOT_WHITE):
        return _WORDS.findall(text)
    return text.split()


class TextEncoder:
    """Encodes texts as the library does, without added special tokens."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t for t in json.loads(spec)["added_tokens"] if t["special"]]
        if not special:
            raise ValueError("the tokenizer needs a special token, which separates words sent together")
        self.mark, self.mark_id = special[-1]["content"], special[-1]["id"]
        self.specials = [t["content"] for t in special]
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.keeps_space = bool(self._direct(" "))
        self.ignores_case = self._direct("A") == self._direct("a")
        vocabulary = self.library.get_vocab()
        self.at_edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.at_edge[[i for t, i in vocabulary.items() if (t[:1] == _SPACE if self.keeps_space else t.endswith(_WORD_END))]] = True
        self._alone = PieceTable()
        self._after_space = PieceTable()

    def _direct(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null is an empty text."""
        out: list[np.ndarray] = []
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and size < _SLICE_CHARS:
                size += len(texts[end] or "")
                end += 1
            out += [np.frombuffer(ids, dtype=self.dtype) for ids in self._encode_slice([t or "" for t in texts[at:end]])]
            at = end
        return out

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        if not self.keeps_space:
            words = [split_words(t) for t in texts]
            with Learned(self, self._alone, words, "") as ids:
                return [b"".join(map(ids, w)) for w in words]
        first, rest = [], []
        for text in texts:
            pieces = self._plain_pieces(text)
            first.append(_PIECES.findall(text) if pieces is None else pieces[:1])
            rest.append([] if pieces is None else pieces[1:])
        with Learned(self, self._alone, first, "") as alone, Learned(self, self._after_space, rest, " ") as spaced:
            return [b"".join([*map(alone, a), *map(spaced, b)]) for a, b in zip(first, rest)]

    @staticmethod
    def _plain_pieces(text: str) -> list[str] | None:
        """The pieces of a text that has only single spaces and line ends between words.

        Each piece but the first stands for a space and itself, or begins with a line end.
        """
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or _UNUSUAL_SPACE.search(text):
            return None
        return text.replace("\n", " \n").split(" ")

    def learn(self, table: dict, pieces: set[str], before: str = "", keep: Callable = bytes) -> None:
        """Add to ``table`` what ``keep`` makes of the ids of pieces that it lacks.

        Punctuation after letters has tokens of its own, and capitals may have those
        of small letters, so the library only sees each different run of letters.
        """
        parts = {}
        for p in pieces:
            core = p.rstrip(_PUNCTUATION)
            if core.isalpha() and len(p) <= _LONG_PIECE:
                parts[p] = (core.lower() if self.ignores_case and max(core) < _LATIN_END else core), p[len(core):]
        cores = {core for core, _ in parts.values()}.difference(table)
        whole = pieces.difference(parts)
        plain = [p for p in whole if not any(s in p for s in self.specials)]
        for p in whole.difference(plain):
            table[p] = keep(self._direct(p if p[:1] == "\n" else before + p))
        for some, encode in ((list(cores), self._encode_letters), (plain, self._encode_marked)):
            for at in range(0, len(some), _BATCH_PIECES):
                part = some[at:at + _BATCH_PIECES]
                table.update(zip(part, map(keep, encode(part, before))))
        tails = {tail: keep(self._direct(tail)) for tail in {tail for _, tail in parts.values()} if tail}
        for p, (core, tail) in parts.items():
            table[p] = table[core] + tails[tail] if tail else table[core]

    def _encode_joined(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _split(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data, width = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
        return [data[a:b] for a, b in zip((starts * width).tolist(), (ends * width).tolist())]

    def _encode_marked(self, pieces: list[str], before: str) -> list[bytes]:
        """The ids of each piece, sent together with a special token between them."""
        ids = self._encode_joined(self.mark.join([p if p[:1] == "\n" else before + p for p in pieces]))
        cuts = np.flatnonzero(ids == self.mark_id)
        return self._split(ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))

    def _encode_letters(self, words: list[str], before: str) -> list[bytes]:
        """The ids of words of letters, sent together as one text where tokens show where each word begins or ends."""
        if before or not self.keeps_space:
            ids = self._encode_joined(before + " ".join(words))
            edges = np.flatnonzero(self.at_edge[ids])
            if len(edges) == len(words):
                if self.keeps_space:
                    return self._split(ids, edges, np.append(edges[1:], len(ids)))
                return self._split(ids, np.append(0, edges[:-1] + 1), edges + 1)
        return self._encode_marked(words, before)


class PieceTable(dict):
    """Ids of pieces.  When it is full, only those that are used again stay."""

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def make_room(self) -> None:
        if len(self) > _TABLE_SIZE:
            self.older = dict(self)
            self.clear()

    def recall(self, pieces: set[str]) -> set[str]:
        """Take back the pieces that were known before; gives the others."""
        known = pieces.intersection(self.older)
        self.update(zip(known, map(self.older.__getitem__, known)))
        return pieces - known


class Learned:
    """Gives the ids of pieces, or what ``keep`` makes of them, after learning the new ones; forgets very long ones at the end."""

    def __init__(self, encoder: TextEncoder, table: PieceTable, texts: list[list[str]], before: str = "", keep: Callable = bytes):
        table.make_room()
        self.table = table
        new = table.recall(set().union(*texts).difference(table))
        encoder.learn(table, new, before, keep)
        self.long = [p for p in new if len(p) > _LONG_PIECE]

    def __enter__(self):
        return self.table.__getitem__

    def __exit__(self, *_):
        for p in self.long:
            self.table.pop(p, None)
