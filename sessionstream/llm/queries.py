"""Ready-made runs of the corpus operators over a folder of tables.

Each function reads ``documents`` (``doc_id, text, lang, source, n_chars``), and ``labels``
(``doc_id, quality, toxic``) where it learns, as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.llm.bpe import encode_and_decode, read_tokenizer
from sessionstream.llm.collocations import collocations
from sessionstream.llm.columns import text_of
from sessionstream.llm.exact_dedup import mark_copies
from sessionstream.llm.license_scan import scan_licenses
from sessionstream.llm.line_dedup import dedup_lines
from sessionstream.llm.mixing import plan_mix
from sessionstream.llm.ngram_join import link_groups
from sessionstream.llm.quality import train_quality, train_word_vectors
from sessionstream.llm.samples import labelled_sample
from sessionstream.llm.sharding import assign_shards, shard_of
from sessionstream.llm.suffix_dedup import remove_repeated
from sessionstream.llm.toxicity import train_toxicity

SHARDS = 40
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SAMPLE_ROWS = 20_000  # labelled documents that a classifier is fitted on, at most
THRESHOLD = 0.3


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 equal shards by ``doc_id``, and where each would go with one shard more."""
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text_of("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard")
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).withColumn("slot", F.col("slot").cast("long")).select("*", grown)


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses as repeated ones, and the digest of what stays."""
    cleaned = dedup_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, and digests of its token ids and of the text decoded from them."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encode_and_decode(read(spark, folder, "documents").select("doc_id", "text"), tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mark_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    marked = mark_copies(read(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    planned = plan_mix(read(spark, folder, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS)
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labels of three quarters of them."""
    docs, held = read(spark, folder, "documents").select("doc_id", "text"), held_out(4, 2)
    sample = labelled_sample(docs, read(spark, folder, "labels").where(~held), "toxic", SAMPLE_ROWS)
    scored = train_toxicity(sample).score(docs, into="score")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_quality``, learnt from the labels of four fifths of them and the words of all."""
    sample = labelled_sample(docs, labels.where(~held_out(5, 0)), "quality", SAMPLE_ROWS)
    return train_quality(sample, train_word_vectors(docs)).score(docs, into="_quality")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    scored = quality_scored(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        F.col("_quality").alias("score"),
        (F.col("_quality") >= THRESHOLD).cast("int").alias("predicted"),
    )


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document: all that is reachable by sharing 80% of the five-word runs."""
    return link_groups(read(spark, folder, "documents").select("doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already has, and the digest of what stays."""
    cleaned = remove_repeated(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which license phrases and notices each document holds, and where."""
    return scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read(spark, folder, "documents").select("lang", "text"))
