"""Each operator over a deployment folder's tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.llm import (
    decontaminate, language, lines, mixing, neighbours, packing, secrets, simhash, token_counts, token_files,
)
from aerosift.llm.encoding import tokenizer_spec
from aerosift.llm.ordering import numbered
from aerosift.session import Scratch, new_run_dir
from aerosift.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of those with a label.

    ``held_out`` marks the last quarter, on which the labels measure the accuracy.
    """
    documents = read_table(spark, root, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4) == 2
    profiles = language.fit_profiles(documents.where(~held_out))
    return language.identify_languages(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash.group_near_duplicates(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain passages of the benchmark."""
    return decontaminate.find_contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document."""
    return secrets.scan_secrets(read_table(spark, root, "documents"))


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_spec("word_bpe_49k.json"), 1, folder)
    return token_files.read_token_files(spark, folder)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_spec("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_spec("byte_bpe_50k.json"), 2)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that repeat an earlier line of the corpus exactly or nearly."""
    return lines.find_repeated_lines(read_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a training mix of all sources takes.

    Sources in the order of their names weigh 5, 2 and 1 over the whole training,
    again and again.  The heavy ones are strongest at its start and the light ones at its end.
    """
    documents = read_table(spark, root, "documents")
    sources = documents.select("source").distinct().select("source", F.col("source").isNull().alias("last"), F.lit(0).alias("all"))
    place = F.col("place") % 3
    knots = F.array(*[F.struct(F.lit(float(at)).alias("at"), F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).alias("weight"))
                      for at, weights in ((0, (7.0, 2.0, 0.5)), (1, (3.0, 2.0, 1.5)))])
    schedule = numbered(sources, ["all"], ["last", "source"], Scratch(spark, "sources")).select("source", F.inline(knots))
    mix = mixing.mix_sources(documents, schedule)
    return mix.groupBy("doc_id", "mix.size", "mix.source_size", "mix.target").agg(F.sum("mix.taken").alias("taken"))
