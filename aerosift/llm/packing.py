"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best-fit decreasing takes documents from long to short and puts each into the
fullest open sequence that still has room.  Documents of one length are
interchangeable, so the plan needs only how many there are of each length: a
table no larger than the sequence length, whatever the corpus.  It says which
ranks among the documents of a length go into which sequences; the ranks come
from prefix sums over the partitions, and each task places its own documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerosift.llm.encoding import encoder_for
from aerosift.session import new_run_dir, stored


class OpenSequences:
    """Open sequences by remaining room, in a segment tree that finds the tightest in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.any[node] = bool(self.groups[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` have ``room`` left."""
        if count and room:
            self.groups[room].append((first, count))
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return ``room, first, count`` of the least room that ``length`` fits into."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: everything above lies to the right of its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.groups[room].pop()
        self._mark(room)
        return room, first, count


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go, by best-fit decreasing.

    Rows of ``length, first_rank, per_sequence, first_sequence, offset``, in order
    of falling length and rising rank: from ``first_rank`` on, each sequence from
    ``first_sequence`` takes ``per_sequence`` documents, the first at ``offset``.
    """
    open_, opened, rows = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = open_.take_tightest(length)
            if found is None:
                found = capacity, opened, -(-left // (capacity // length))
                opened += found[2]
            room, first, count = found
            per = room // length
            full = min(count, left // per)
            for per_each, some in ((per, full), (left - full * per if full < count else 0, 1)):
                if per_each and some:
                    rows.append((length, rank, per_each, first, capacity - room))
                    open_.add(room - per_each * length, first, some)
                    rank, left, first, count = rank + per_each * some, left - per_each * some, first + some, count - some
            open_.add(room, first, count)
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, spec: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces to pack: ``doc_id, piece, start, length, ids_crc32`` of each document's ids and ``end_id``.

    A document of at most ``capacity`` ids is one piece.  A longer one is cut into
    pieces of exactly ``capacity``, except that its first may be shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(spec), np.array([end_id], dtype="<u4")
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = np.concatenate([ids.astype("<u4"), end])
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    for column, value in zip(out, (doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in out], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint")


def _with_longs(df: DataFrame, *names: str) -> T.StructType:
    return T.StructType([*df.schema, *[T.StructField(n, T.LongType()) for n in names]])


def _with_places(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length within each partition: ``part, place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            values, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
            place = np.empty(len(lengths), dtype=np.int64)
            place[order] = np.arange(len(lengths)) - np.repeat(starts, counts) + np.repeat(
                [seen.get(v, 0) for v in values.tolist()], counts).astype(np.int64)
            for v, n in zip(values.tolist(), counts.tolist()):
                seen[v] = seen.get(v, 0) + n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part)), pa.array(place)], [*batch.schema.names, "part", "place"])

    return pieces.mapInArrow(run, _with_longs(pieces, "part", "place"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.
    """
    folder = new_run_dir(pieces.sparkSession, "packing")
    placed = stored(_with_places(pieces), folder)
    sizes = stored(placed.groupBy("length", "part").agg(F.count("*").alias("n")), folder)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    widest = max(counts.values(), default=0) + 1
    keys = (capacity - plan[:, 0]) * widest + plan[:, 1]
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(keys, (capacity - length) * widest + rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(row[:, 3] + nth // row[:, 2]),
                 pa.array(row[:, 4] + nth % row[:, 2] * length)], [*names, "sequence_id", "offset"])

    return placed.join(bases, ["length", "part"]).select(*names, (F.col("place") + F.col("base")).alias("rank")) \
        .mapInArrow(run, _with_longs(pieces, "sequence_id", "offset"))


def pack_documents(documents: DataFrame, spec: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Tokenize and pack every document: one row for each piece, with its sequence and offset.

    A null text is empty and packs as its end id alone.  Rows that repeat a
    document are packed each; columns other than ``doc_id`` and ``text`` are not read.
    """
    return pack_pieces(token_pieces(documents, spec, end_id, capacity), capacity)
