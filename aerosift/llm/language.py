"""Language identification with hyperdimensional n-gram profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram is the product
of its letters' vectors, each rotated by its place in the n-gram, so the same
letters in another order give an unrelated vector.  A text is the sum of its
n-grams, a language the sum of its texts, and a text gets the language whose
profile makes the smallest angle with it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# Measured with profiles of four languages on held-out texts of 100 different n-grams or more:
# nearly all score over 0.45, and 99 of 100 under 0.35 once the profile of their language is left out.
LEAST_SCORE = 0.35
CLEAR_NGRAMS = 100
_BLOCK_CHARS = 1_000_000
_SLICE = 8192
_TEXTS = 1000


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector for each language, in the order of ``languages``."""

    languages: tuple[str, ...]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: is it a letter; is it a letter or a mark that belongs to one."""
    kinds = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    letter = np.array([k == "L" for k in kinds])
    return letter, letter | np.array([k == "M" for k in kinds])


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _ngram_vectors(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Vectors of n-grams given as rows of indexes into ``codes``."""
    letters = np.stack([_letter_vector(int(c)) for c in codes])
    out = np.ones((len(places), DIMENSIONS), dtype=np.int8)
    for k in range(NGRAM):
        out *= np.roll(letters, NGRAM - 1 - k, axis=1)[places[:, k]]
    return out.astype(np.float32)


def _symbols(text: str) -> tuple[np.ndarray, bool]:
    """Lower-case letters with one space between and around words; whether there are letters."""
    letter, part = _letters()
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(part[codes], codes, 32)
    spaces = codes == 32
    return codes[~(spaces & np.roll(spaces, 1)) | (np.arange(len(codes)) == 0)], bool(letter[codes].any())


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of whole texts, and which of them have letters; the others are zero."""
    total = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    known = np.zeros(len(texts), dtype=bool)
    rows: list[int] = []
    parts: list[np.ndarray] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), _BLOCK_CHARS):
            codes, has_letters = _symbols(text[at:at + _BLOCK_CHARS])
            if has_letters:
                known[i] = True
                rows.append(i)
                parts.append(codes)
                size += len(codes)
        if parts and (size >= _BLOCK_CHARS or i == len(texts) - 1):
            _bundle(total, rows, parts)
            rows, parts, size = [], [], 0
    if parts:
        _bundle(total, rows, parts)
    norms = np.linalg.norm(total, axis=1, keepdims=True)
    return total / np.where(norms == 0, 1, norms), known


def _bundle(total: np.ndarray, rows: list[int], parts: list[np.ndarray]) -> None:
    """Add the n-grams of each part to its row of ``total``."""
    letters = np.concatenate(parts)
    used = np.bincount(letters) > 0
    codes, symbols = np.flatnonzero(used), (np.cumsum(used) - 1)[letters]
    inside = np.concatenate([np.arange(len(p)) < len(p) - NGRAM + 1 for p in parts])
    keys = np.zeros(len(symbols), dtype=np.int64)
    for k in range(NGRAM):
        keys = keys * len(codes) + np.roll(symbols, -k)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])[inside]
    distinct, column = np.unique(keys[inside], return_inverse=True)
    places = np.stack([distinct // len(codes) ** (NGRAM - 1 - k) % len(codes) for k in range(NGRAM)], axis=1)
    # One entry for each n-gram of each part, with its count, by slices of n-grams and then by part.
    entries, counts = np.unique((column // _SLICE * len(parts) + owner) * _SLICE + column % _SLICE, return_counts=True)
    sums = np.zeros((len(parts), DIMENSIONS), dtype=np.float32)
    bounds = np.searchsorted(entries, np.arange(len(distinct) // _SLICE + 2) * len(parts) * _SLICE)
    for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            vectors = _ngram_vectors(codes, places[number * _SLICE:(number + 1) * _SLICE])
            who, what = np.divmod(entries[start:end] - number * len(parts) * _SLICE, _SLICE)
            _add_weighed(sums, vectors, who, what, counts[start:end].astype(np.float32))
    np.add.at(total, rows, sums)


def _add_weighed(sums: np.ndarray, vectors: np.ndarray, who: np.ndarray, what: np.ndarray, counts: np.ndarray) -> None:
    """Add ``counts`` times the vectors ``what`` to the rows ``who``, which ascend.

    Rows go in groups of bounded size: as a matrix product where they share many
    n-grams, else row by row.  All sums are whole numbers, so both ways agree.
    """
    for first in range(who[0], who[-1] + 1, 256):
        a, b = np.searchsorted(who, [first, first + 256])
        if b - a > 16 * len(vectors):
            table = np.zeros((256, len(vectors)), dtype=np.float32)
            table[who[a:b] - first, what[a:b]] = counts[a:b]
            rows = min(256, len(sums) - first)
            sums[first:first + rows] += table[:rows] @ vectors
            continue
        starts = a + np.flatnonzero(np.diff(who[a:b], prepend=-1))
        for start, end in zip(starts, [*starts[1:], b]):
            sums[who[start]] += counts[start:end] @ vectors[what[start:end]]


def fit_profiles(labelled: DataFrame, per_language: int = 4000) -> LanguageProfiles:
    """Learn one profile for each value of ``lang`` from the rows' ``text``.

    About ``per_language`` documents are learned for each language, chosen by a
    hash of their text; a language with fewer gives all it has.  Rows without a
    language are not used.  More than ``MAX_LANGUAGES`` languages are an error:
    such a column holds something else.
    """
    rows = labelled.select(F.col("lang").alias("lang"), F.col("text").alias("text")).where("lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages")
    if not sizes:
        return LanguageProfiles((), np.zeros((0, DIMENSIONS), dtype=np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors, _ = text_vectors(batch.column(1).to_pylist())
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                totals[lang] = totals.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(totals), "vector": list(totals.values())},
            schema=pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.float64()))]))

    summed = (chosen.mapInArrow(sums, "lang string, vector array<double>")
              .select("lang", F.posexplode("vector").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    table = summed.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy(dtype=np.float32)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(tuple(table.index), vectors / np.where(norms == 0, 1, norms))


def predict(texts: list[str | None], profiles: LanguageProfiles) -> tuple[list[str], np.ndarray]:
    """The language and the cosine with its profile, from 0 to 1, of each text."""
    vectors, known = text_vectors(texts)
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    cosines = vectors @ profiles.vectors.T
    best = cosines.argmax(axis=1)
    langs = [profiles.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    scores = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(np.float64)
    return langs, np.where(known, scores, 0.0)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents``, from its whole ``text`` alone.

    A null text, or one without letters, gets ``und`` with score 0.  Repeated
    rows are predicted each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = predict(batch.column(1).to_pylist(), profiles)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def _is_clear(text: str) -> bool:
    """Whether a text has ``CLEAR_NGRAMS`` different n-grams, enough for its score to mean something."""
    seen: set[tuple[int, ...]] = set()
    for at in range(0, len(text), 10_000):
        codes = _symbols(text[at:at + 10_000])[0].tolist()
        seen.update(zip(*[codes[k:] for k in range(NGRAM)]))
        if len(seen) >= CLEAR_NGRAMS:
            return True
    return False


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small batches, since vectors and copies of all their texts are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(at, _TEXTS)


def keep_recognised(documents: DataFrame, profiles: LanguageProfiles, least: float = LEAST_SCORE) -> DataFrame:
    """The rows whose text may be in a known language.

    Texts without letters go, and so do those that score less than ``least``:
    they are in another language or in none.  A word repeated over and over can
    outweigh the rest of a text, so a low score is taken again from its different
    words.  Texts of few different n-grams score low in their own language too and
    stay.  All columns stay as they are.
    """
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            texts = batch.column(at).to_pylist()
            langs, scores = predict(texts, profiles)
            keep = np.array([x != UNDETERMINED for x in langs], dtype=bool)
            low = [i for i in np.flatnonzero(keep & (scores < least)) if _is_clear(texts[i])]
            if low:
                keep[low] = predict([" ".join(dict.fromkeys(texts[i].split())) for i in low], profiles)[1] >= least
            yield batch.filter(pa.array(keep))

    return documents.mapInArrow(run, documents.schema)
