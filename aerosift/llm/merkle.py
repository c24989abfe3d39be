"""A hash tree over a dataset, by which every row can be checked against one root.

Each row is a leaf.  The leaves of one group of rows, such as a language, form a
tree of pairs, and the groups' roots form the tree above them.  A tree is cut
into aligned blocks of leaves; a block keeps each of its levels as one string of
hex digests, so parents and siblings are substrings at fixed places.  The roots
of the blocks are the leaves of the next layer, until one root is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.llm.ordering import numbered
from aerosift.session import Scratch

HEX = 64
BLOCK_LEVELS = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: tuple[str, ...] = LEAF_COLUMNS) -> Column:
    """The SHA-256 of a row: ``-`` for a null value, else its length in bytes, ``:`` and the value as text."""
    def encoded(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[encoded(c) for c in columns]), 256)


def _parents(level: Column) -> Column:
    """The level above: the hash of every two neighbouring digests; a last one without neighbour is hashed alone."""
    pairs = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * HEX)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * HEX + 1, F.lit(2 * HEX)), 256)), "")


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of a leaf's ancestors in their pairs, from the leaf's level up."""
    def beside(level: Column, height: Column) -> Column:
        node = F.call_function("shiftright", at, height)
        odd = node % 2
        return F.struct(F.substring(level, (node - 1) * HEX + 1, odd * HEX).alias("left"),
                        F.substring(level, (node + 1) * HEX + 1, (1 - odd) * HEX).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _members(layer: DataFrame) -> DataFrame:
    """The members of a layer's blocks with their siblings ``beside`` them inside the block: ``tree, block, m``.

    The siblings are cut out of the block before its members become rows, as each
    row would else carry a copy of the whole block.
    """
    def cut(member: Column) -> Column:
        at = (member.place % (1 << BLOCK_LEVELS)).cast("int")
        return member.withField("beside", _siblings(F.col("levels"), at))

    return layer.select("tree", "block", F.explode(F.transform("members", cut)).alias("m"))


def _layers(nodes: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """Reduce every tree of ``nodes`` (``tree, place, digest``) to its root.

    Returns the stored blocks of each layer (``tree, block, members, levels``) and
    the roots (``tree, digest``).
    """
    layers = []
    while True:
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("n"))
        blocks = nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place")]))).alias("members"))
        height = F.when(F.col("n") > 1, F.least(F.lit(BLOCK_LEVELS), F.length(F.bin(F.col("n") - 1)))).otherwise(0)
        leaves = F.array_join(F.transform("members", lambda m: m.digest), "")
        levels = F.aggregate(F.sequence(F.lit(0), height), F.array().cast("array<string>"), lambda done, i: F.concat(
            done, F.array(F.when(i == 0, F.col("leaves")).otherwise(_parents(F.element_at(done, -1))))))
        layers.append(scratch.store(blocks.join(sizes, "tree").withColumn("leaves", leaves)
                                    .select("tree", "block", "members", levels.alias("levels"))))
        nodes = layers[-1].select("tree", F.col("block").alias("place"), F.element_at("levels", -1).alias("digest"))
        if not nodes.where("place > 0").count():
            return layers, nodes.select("tree", "digest")


def _paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, block`` and ``above`` of the lowest layer's blocks: the siblings on the way from each block's root up.

    ``above`` has the same for the trees' roots, as ``tree, above``.
    """
    paths = layers[-1].select("tree", "block").join(above, "tree")
    for layer in reversed(layers[1:]):
        paths = _members(layer).join(paths, ["tree", "block"]).select(
            "tree", F.col("m.place").alias("block"), F.concat("m.beside", "above").alias("above"))
    return paths


def write_manifest(documents: DataFrame, folder: str, columns: tuple[str, ...] = LEAF_COLUMNS,
                   group: str = "lang", key: str = "doc_id") -> None:
    """Store the hash trees of ``documents`` under ``folder``, one tree for each value of ``group``.

    Leaves ascend by ``key``, nulls first; rows that share a key go by their hash.
    The groups' roots ascend by ``group``, nulls first, and their tree has the root
    of the whole.  Columns other than ``columns`` don't count.  An empty table
    gives an empty manifest.

    The manifest is a table of blocks: ``members`` are the keys and hashes of up to
    256 rows, ``levels`` their subtree, and ``above`` the siblings from there up.
    """
    scratch = Scratch(documents.sparkSession, "merkle")
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = scratch.store(documents.select(tree.alias("tree"), F.col(key).alias("key"), leaf_hash(columns).alias("digest")))
    layers, roots = _layers(numbered(leaves, ["tree"], ["key", "digest"], scratch), scratch)
    tops = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["tree"], ["name"], scratch)
    upper, root = _layers(tops, scratch)
    whole = root.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("above"), F.col("digest").alias("root"))
    above = _members(upper[0]).join(_paths(upper, whole.select("tree", "above")), ["tree", "block"]).join(whole.select("tree", "root"), "tree").select(
        F.col("m.name").alias("tree"), F.col("m.digest").alias("subroot"), "root", F.concat("m.beside", "above").alias("above"))
    above = scratch.store(above)
    paths = _paths(layers, above.select("tree", "above"))
    layers[0].join(paths, ["tree", "block"]).join(above.select("tree", "subroot", "root"), "tree").write.parquet(folder)
    scratch.keep_only()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def verify_documents(documents: DataFrame, manifest: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS,
                     key: str = "doc_id") -> DataFrame:
    """Check ``documents`` against a manifest: one row for each row that the manifest was made from.

    ``leaf``, ``subroot`` and ``root`` are the manifest's, and ``proof_sha256`` covers
    the siblings from the leaf up.  ``folded_root`` is the root that the given row
    leads to with these siblings; ``verified`` tells whether it is the manifest's.
    A row that is missing from ``documents`` has no folded root and isn't verified.
    Of rows that share a key, each one is found by its hash; one that changed is
    compared with any other row of its key.  Rows unknown to the manifest give none.
    """
    # Only keys and hashes are joined: a row meets its block's strings where its own siblings are cut out of them.
    given = documents.select(F.col(key).alias("key"), leaf_hash(columns).alias("given"))
    shown = given.groupBy("key").agg(F.min("given").alias("given"), F.count("*").alias("n"))
    known = manifest.select("tree", "block", F.explode("members").alias("m")).select(
        "tree", "block", F.col("m.place").alias("place"), F.col("m.key").alias("known_key"), F.col("m.digest").alias("leaf"))
    met = known.join(shown, F.col("known_key").eqNullSafe(F.col("key")), "left")
    repeated = given.join(shown.where("n > 1").select(F.col("key").alias("k")), F.col("key").eqNullSafe(F.col("k")), "left_semi") \
        .select(F.col("key").alias("k"), F.col("given").alias("g")).distinct()
    met = met.join(repeated, F.col("known_key").eqNullSafe(F.col("k")) & (F.col("leaf") == F.col("g")), "left")
    rows = met.select("tree", "block", "place", "known_key", "leaf", F.coalesce("g", "given").alias("given"))
    steps = F.concat(_siblings(F.col("levels"), (F.col("place") % (1 << BLOCK_LEVELS)).cast("int")), F.col("above"))
    folded = F.aggregate("steps", F.col("given"), lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))
    proof = F.array_join(F.transform("steps", lambda s: F.concat(s.left, s.right)), "")
    return rows.join(manifest.select("tree", "block", "levels", "above", "subroot", "root"), ["tree", "block"]) \
        .select("known_key", "leaf", "given", "subroot", "root", steps.alias("steps")) \
        .select(F.col("known_key").alias(key), "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                folded.alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
