"""Turn raw documents into a tokenized training mix.

Documents of poor quality go, then lines that many documents share, then near copies. What is
left is mixed by source and encoded. Every stage takes ``(spark, docs, folder)``, where ``docs``
is what the stage before it kept, read from its files, and ``folder`` holds the ``labels`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionstream.config import checkpointed, work_folder
from sessionstream.llm.bpe import encode_and_decode, read_tokenizer
from sessionstream.llm.line_dedup import dedup_lines
from sessionstream.llm.mixing import mix_sources
from sessionstream.llm.ngram_join import link_groups
from sessionstream.llm.queries import SOURCE_WEIGHTS, THRESHOLD, quality_scored, read


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_scored(docs, read(spark, folder, "labels")).where(F.col("_quality") >= THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that three or more documents have from all but one of them."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number for each row that follows from its file and its place there.

    So it is the same however often, and in whatever tasks, the files are read.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(r["_file"] for r in placed.select("_file").distinct().collect())
    starts = spark.createDataFrame([(file, i << 40) for i, file in enumerate(files)], "_file string, _start long")
    return placed.join(F.broadcast(starts), "_file").select(*docs.columns, (F.col("_start") + F.col("_place")).alias("_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id, and all rows without id.

    Rows are told apart by their place, not their id: of repeated rows one stays, and different
    texts that share an id are judged each on its own. Texts without words are copies of nothing.
    """
    rows = numbered(spark, docs)
    known = rows.where(F.col("doc_id").isNotNull())
    groups = link_groups(known.select("_row", "text"), doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    groups = checkpointed(groups.join(known.select("_row", "doc_id"), "_row"))
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    copies = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document's token ids, packed as little-endian unsigned 32-bit integers, and the digest of what they decode to."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each stage's result is stored for the next one."""
    docs, stored = read(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{stored}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
