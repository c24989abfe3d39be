"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations that begin with the same turns meet in one node for each such turn.
Totals over whole subtrees come from contracting the tree: leaves are folded into
their parents, chains of only children are halved, and the removed chain links
get their totals back in reverse order.  The number of rounds is logarithmic
for any shape of tree, so one very long conversation costs few more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.ordering import in_parts
from aerosift.session import Scratch

ROOT = bytes(16)
_IDS_A_PIECE = 4096
_PREFIX = "conv_id bigint, depth bigint, key binary, parent binary, bytes bigint, ends boolean"


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each beginning of each conversation, from the empty one on.

    ``key`` is a digest of all turns so far.  Tasks read the digests of single
    turns in order and keep only the last ``key``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for conv_id, digest, size in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None:  # the mark of a new conversation
                    new = (conv_id, 0, ROOT, None, 0)
                else:
                    new = (conv_id, held[1] + 1, hashlib.sha256(held[2] + digest).digest()[:16], held[2], size)
                if held is not None:
                    rows.append((*held, digest is None))
                held = new
            if rows:
                yield _batch(rows)
        if held is not None:
            yield _batch([(*held, True)])

    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    said = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(1).alias("mark"), "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("bytes"))
    marks = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(0).alias("mark"))
    return said.unionByName(marks, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "mark", "turn", "digest").select("conv_id", "digest", "bytes").mapInArrow(run, _PREFIX)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
    names = [field.split()[0] for field in _PREFIX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _id_hashes(ends: DataFrame, scratch: Scratch) -> DataFrame:
    """``key, ends_sha256``: the SHA-256 of each node's conversation ids in ascending order, with commas between them.

    Ids are sorted and joined in pieces by many tasks, so that the hash of a node
    with very many conversations reads few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if new == key:
                    state.update(b"," + ids.encode())
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = new, hashlib.sha256(ids.encode())
            if done:
                yield hashes(done)
        if key is not None:
            yield hashes([(key, state.hexdigest())])

    def hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])

    pieces = in_parts(ends.select("key", "conv_id"), ["key", "conv_id"], scratch) \
        .groupBy("key", F.floor(F.col("row") / _IDS_A_PIECE).alias("piece")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids") \
        .mapInArrow(run, "key binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], scratch: Scratch) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the node and everything below it.

    ``nodes`` has ``id, parent``, the number of children as ``n_children`` and the
    values; roots have a null ``parent``.  A round rakes and compresses in two joins.
    """
    passed = [f"passed_{v}" for v in values]  # what links taken out above a node add to what it passes on
    both = list(zip(values, passed))
    live = nodes.select("id", "parent", "n_children", *values, *[F.lit(0).cast("bigint").alias(p) for p in passed])
    rounds = []
    while True:
        coin = lambda node: F.pmod(F.xxhash64(F.col(node), F.lit(len(rounds))), F.lit(2))
        # Rake: the total of a leaf is known and goes into its parent.
        leaf = F.col("n_children") == 0
        below = live.groupBy(F.col("parent").alias("id")).agg(
            F.count_if(leaf).alias("raked"), F.min(F.when(~leaf, F.col("id"))).alias("child"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(p))).alias(f"gift_{v}") for v, p in both],
            *[F.sum(F.when(~leaf, F.col(p))).alias(f"child_{p}") for p in passed])
        raked = live.join(below, "id", "left").withColumns({
            "leaf": leaf, "n_children": F.col("n_children") - F.coalesce("raked", F.lit(0)),
            **{v: F.col(v) + F.coalesce(f"gift_{v}", F.lit(0)) for v in values}})
        # Compress: of a chain's nodes, those with a coin of 1 above one of 0 are taken out.
        link = ~F.col("leaf") & (F.col("n_children") == 1) & F.col("parent").isNotNull() & (coin("id") == 1) & (coin("child") == 0)
        marked = raked.withColumn("link", F.coalesce(link, F.lit(False)))
        moved = marked.where("link").select(
            F.col("child").alias("id"), F.col("parent").alias("above"), *[(F.col(v) + F.col(p)).alias(f"link_{v}") for v, p in both])
        rounds.append(scratch.store(marked.join(moved, "id", "left").select(
            "id", F.coalesce("above", "parent").alias("parent"), "n_children", "leaf", "link", "child",
            *[(F.col(v) + F.when(F.col("link"), F.col(f"child_{p}")).otherwise(0)).alias(v) for v, p in both],
            *[(F.col(p) + F.coalesce(f"link_{v}", F.lit(0))).alias(p) for v, p in both])))
        live = rounds[-1].where("not leaf and not link").drop("leaf", "link", "child")
        if not live.count():
            break
    done, links = (_union([r.where(kind) for r in rounds]) for kind in ("leaf", "link"))
    done, links = done.select("id", *values), links.select("id", "child", *values)
    # Expand: a link has its own part and the total of the node below it, which may be a link that was taken out later.
    for _ in range(len(rounds).bit_length()):
        further = links.select(F.col("id").alias("child"), F.col("child").alias("next"), *[F.col(v).alias(f"next_{v}") for v in values])
        links = scratch.store(links.join(further, "child", "left").select(
            "id", F.coalesce("next", "child").alias("child"), *[(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values]))
    ends = done.select(F.col("id").alias("child"), *[F.col(v).alias(f"end_{v}") for v in values])
    return done.unionByName(links.join(ends, "child").select("id", *[(F.col(v) + F.col(f"end_{v}")).alias(v) for v in values]))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    - ``conv_id, depth``: the smallest conversation that begins so, and the number of turns;
    - ``parent_conv_id``: the same for the beginning without its last turn;
    - ``n_convs``: how many conversations begin so, and ``ends_sha256``: the hash of the
      ids, ascending and joined by commas, of those that end here;
    - ``n_children``: how many ways it goes on, and ``n_leaves``: how many ways it ends at last;
    - ``saved_tokens``: the bytes of text that need not be read again in the whole
      subtree, if each shared turn is read once.

    Turns go by ``turn``, nulls first, and equal ones by a digest of what is said.
    Null roles and texts are empty.  ``conversations`` may name conversations
    without turns (``conv_id``); they belong to the empty beginning.  Rows with a
    null ``conv_id`` form one conversation.  Without any rows there is no node.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    ids = turns.select("conv_id").distinct() if conversations is None else \
        turns.select("conv_id").unionByName(conversations.select("conv_id")).distinct()
    prefixes = scratch.store(_prefixes(turns, ids))
    nodes = scratch.store(prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_key"),
        F.min("bytes").alias("bytes"), F.count("*").alias("n_convs")).withColumn("id", F.monotonically_increasing_id()))
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("key").alias("parent_key"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hashes = _id_hashes(prefixes.where("ends"), scratch)
    known = scratch.store(nodes.join(above, "parent_key", "left").join(children, "key", "left").join(hashes, "key", "left").select(
        "id", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "bytes"))
    own = known.select("id", "parent", "n_children", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = scratch.store(subtree_totals(own, ["n_leaves", "saved_tokens"], scratch))
    scratch.keep_only(known, totals)
    return known.join(totals, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
