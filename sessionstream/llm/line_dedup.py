"""Remove lines that recur across documents, shuffling only lines that are likely to recur."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.llm.bloom import KEYS_SCHEMA, packed_keys, seen_twice
from sessionstream.llm.parts import in_parts


def line_key(line: bytes) -> bytes:
    """What makes lines equal: A to Z in lower case, and no white space at either end."""
    return line.strip(b"\t\n\x0b\x0c\r ").lower()


def long_keys(text: str, min_chars: int) -> list[bytes]:
    """The keys of a text's lines that have at least ``min_chars`` characters, each once."""
    keys = {line_key(line) for line in text.encode().split(b"\n")}
    return sorted(k for k in keys if len(k) >= min_chars and len(k.decode()) >= min_chars)


def repeated_lines(
    docs: DataFrame, min_chars: int, min_docs: int, filter_bits: int, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``(doc_id, line)`` for every line key that a document must lose.

    Those are the keys found in at least ``min_docs`` documents, in each of these but the one
    with the largest id. Two Bloom filters tell which lines may occur in two documents; only
    those leave their task. They are then counted by their whole text.
    """
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text")
    )

    def hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            keys = [key for t in batch.column("text").to_pylist() for key in long_keys(t, min_chars)]
            yield packed_keys(hashes(keys))

    suspects = docs.sparkSession.sparkContext.broadcast(seen_twice(texts.mapInArrow(send_hashes, KEYS_SCHEMA), filter_bits))

    def send_suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            keys = [long_keys(t, min_chars) for t in batch.column("text").to_pylist()]
            ids = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            keys = [key for found in keys for key in found]
            held = np.flatnonzero(suspects.value.holds(hashes(keys)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids[held])), pa.array([keys[i].decode() for i in held], pa.string())],
                ["doc_id", "line"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(send_suspects, f"doc_id {id_type}, line string").distinct()
    counted = found.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keep_id"))
    repeated = counted.where(F.col("documents") >= min_docs).select("line", "keep_id")
    return found.join(repeated, "line").where(F.col("doc_id") != F.col("keep_id")).select("doc_id", "line")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    filter_bits: int = 1 << 28,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents have, except in the document with the largest id.

    Lines are the parts between line feeds. They are equal when their keys are (``line_key``),
    and keys under ``min_chars`` characters always stay. A document loses every line with a
    dropped key, and the others are joined again. Adds ``n_lines`` (before dropping) and
    ``n_dropped``. A null or empty text is one empty line, and becomes or stays empty. Rows that
    share an id count as one document; rows without one keep all lines and count for nothing.

    ``filter_bits`` is the size of the Bloom filter that tasks get (see ``seen_twice``): 32 MB by
    default, enough for about 25 million distinct long lines at few wrong suspects.
    """
    drop = repeated_lines(docs, min_chars, min_docs, filter_bits, text, doc_id)
    lines = drop.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_drop"))

    def clean(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for value, drop in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
            lines = (value or "").encode().split(b"\n")
            keys = {d.encode() for d in drop or ()}
            kept = [line for line in lines if line_key(line) not in keys] if keys else lines
            out.append({"text": b"\n".join(kept).decode(), "lines": len(lines), "dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("lines", pa.int64()), ("dropped", pa.int64())]))

    udf = F.arrow_udf(clean, "text string, lines long, dropped long")
    joined = docs.join(lines, F.col(doc_id) == F.col("_id"), "left").withColumn("_clean", udf(F.col(text), F.col("_drop")))
    columns = [F.col("_clean.text").alias(c) if c == text else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.col("_clean.lines").alias("n_lines"), F.col("_clean.dropped").alias("n_dropped"))
