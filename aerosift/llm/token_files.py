"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A token folder holds, for each part of the corpus in document order:

- ``<part>.ids``: the ids of all its documents, one after the other, as unsigned
  little-endian integers of 2 bytes, or 4 if the vocabulary needs them;
- ``<part>.offsets``: where each document begins in ``.ids``, and the end, as
  unsigned 64-bit integers;
- ``<part>.docs``: the documents' ids as signed 64-bit integers.

``manifest`` is a Parquet table of the parts with the number of documents and
ids before each, so a reader finds any position of the whole corpus without
reading other parts.  Files are read through a memory map where the folder is a
mounted one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerosift.llm.encoding import encoder_for

NO_ID = -(1 << 63)


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(documents: DataFrame, spec: str, end_id: int, folder: str) -> None:
    """Encode every whole ``text`` and write a token folder, in ascending order of ``doc_id``.

    ``spec`` is the text of a tokenizer file and ``end_id`` ends each document.
    A null text is empty.  A null ``doc_id`` comes first and is written as the
    smallest 64-bit integer.  ``folder`` must be one that every executor reaches.

    Spark cuts the documents into ranges of ids; each task writes one part under
    a name of its own, and only parts of tasks that succeeded enter the manifest.
    So a lost executor or a second attempt leaves no wrong files behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(spec), TaskContext.get().partitionId()
        fs, path = _open_folder(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        documents_seen = total = 0
        fs.create_dir(path, recursive=True)
        with (fs.open_output_stream(f"{path}/{name}.ids") as ids, fs.open_output_stream(f"{path}/{name}.offsets") as offsets,
              fs.open_output_stream(f"{path}/{name}.docs") as docs):
            for batch in batches:
                encoded = encoder.encode(batch.column(1).to_pylist())
                ids.write(b"".join(x for e in encoded for x in (e.tobytes(), end)))
                ends = total + np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
                offsets.write(np.concatenate([[total], ends[:-1]]).astype("<u8").tobytes() if len(ends) else b"")
                docs.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents_seen += len(encoded)
                total = int(ends[-1]) if len(ends) else total
            offsets.write(np.array([total], dtype="<u8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": [part], "name": [name], "width": [encoder.dtype.itemsize], "n_docs": [documents_seen], "n_ids": [total]})

    parts = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(run, "part bigint, name string, width bigint, n_docs bigint, n_ids bigint")
             .where("n_docs > 0"))
    parts.write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    documents.sparkSession.read.parquet(f"{folder}/parts").select(
        "*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n_docs", "n_ids")],
    ).write.parquet(f"{folder}/manifest")


def read_part(folder: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, document offsets and document ids of one part, memory-mapped if the folder is mounted."""
    fs, path = _open_folder(folder)
    arrays = []
    for end, dtype in (("ids", f"<u{width}"), ("offsets", "<u8"), ("docs", "<i8")):
        if isinstance(fs, pafs.LocalFileSystem):
            arrays.append(np.memmap(f"{path}/{name}.{end}", dtype=dtype, mode="r"))
        else:
            with fs.open_input_file(f"{path}/{name}.{end}") as f:
                arrays.append(np.frombuffer(f.read(), dtype=dtype))
    return arrays[0], arrays[1], arrays[2]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a token folder: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = read_part(folder, row["name"], row["width"])
                bounds = offsets.astype(np.int64)
                for at in range(0, len(docs), 10_000):
                    some = bounds[at:at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(some.tolist(), some[1:].tolist())]
                    who = np.array(docs[at:at + 10_000])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(who, mask=who == NO_ID), pa.array(some[:-1] + row["n_ids_before"]),
                        pa.array(np.diff(some)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
