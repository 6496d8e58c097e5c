"""Remove passages that an earlier document already has, found by merging Burrows-Wheeler transforms.

Equal strings of ``LENGTH`` bytes also agree on where their smallest k-gram hash lies. So texts
are cut into short pieces by that k-gram, the anchor, and pieces meet by their anchor: every string
lies whole in one piece, and equal strings meet. Only anchors that may occur in two documents are sent.
An anchor with very many different pieces would fill a task, so its strings meet one by one instead.
Of equal texts only the one with the smallest id is searched: it has all that the others could lose or own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.llm.bloom import KEYS_SCHEMA, SLICES, HashFilter, packed_keys, seen_twice
from sessionstream.llm.bwt import repeated, transform

LENGTH = 50  # bytes that two documents must share in a row
GRAM = 16  # bytes of an anchor, a power of two
MERGED_BYTES = 1 << 16  # text that is merged at a time, if no single anchor has more
SHARDS = 2
COUNTED = 256  # sampled pieces by which a crowded anchor is told


def gram_hashes(raw: bytes) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` bytes."""
    hashes, width = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def anchored_pieces(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a text's pieces, and their first and last string's starts.

    A piece holds neighbouring strings of ``LENGTH`` bytes with the same anchor. A shorter text has none.
    """
    if len(raw) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = gram_hashes(raw)

    # The upper half of a hash and the distance from the end, so that the rightmost of equal ones wins.
    half = np.uint64(0xFFFFFFFF)
    lowest = (hashes & ~half) | (half - np.arange(len(hashes), dtype=np.uint64))
    window, width = LENGTH - GRAM + 1, 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < window:
        lowest = np.minimum(lowest[: len(lowest) - window + width], lowest[window - width :])
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    last = np.append(first[1:], len(lowest)) - 1
    return hashes[(half - (lowest[first] & half)).astype(np.int64)], first, last


def copied_texts(docs: DataFrame, filter_bits: int) -> tuple[HashFilter, DataFrame]:
    """Which texts have to be searched, and the spans that whole copies of them lose.

    The filter holds ``copy`` of every text's row with the smallest id. Now and then it lets another
    one through, which is then searched too and loses the same.
    """
    texts = docs.select("doc_id", "form", "copy", F.octet_length("text").alias("bytes"), F.sha2("text", 256).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min(F.struct("doc_id", "copy")).alias("first"))

    def send_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Twice, since the filter keeps what it sees twice.
            yield packed_keys(np.repeat(batch.column(0).to_numpy().view(np.uint64), 2))

    searched = seen_twice(firsts.select("first.copy").mapInArrow(send_firsts, KEYS_SCHEMA), filter_bits)
    copies = texts.join(firsts.select("digest", F.col("first.doc_id").alias("owner")), "digest")
    copies = copies.where((F.col("owner") < F.col("doc_id")) & (F.col("bytes") >= LENGTH))
    strings = (F.col("bytes") - F.lit(LENGTH - 1)).cast("long").alias("strings")
    return searched, copies.select("doc_id", "form", F.lit(0).cast("long").alias("start"), strings, "owner")


def crowded_anchors(docs: DataFrame, crowd: int) -> np.ndarray:
    """Anchors with more than about ``crowd`` different pieces in all texts, sorted.

    They are told from a sample of the different pieces, drawn by content, so copies count once.
    A wrong guess near the bound changes where strings meet, never what is found.
    """
    every = max(1, crowd // COUNTED)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64),) * 2]
            for raw in (t.encode() for t in batch.column("text").to_pylist()):
                anchors, first, last = anchored_pieces(raw)
                if len(anchors):
                    sums = np.append(np.uint64(0), np.cumsum(gram_hashes(raw)))
                    marks = sums[last + LENGTH - GRAM + 1] - sums[first]
                    drawn = (marks >> np.uint64(20)) % np.uint64(every) == 0
                    found.append((anchors[drawn], marks[drawn]))
            columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "mark"])

    pieces = docs.select("text").mapInArrow(sample, "anchor long, mark long").distinct()
    crowded = pieces.groupBy("anchor").count().where(F.col("count") > crowd // every).select("anchor").collect()
    return np.sort(np.array([r.anchor for r in crowded], np.int64).view(np.uint64))


def suspects(batch: pa.RecordBatch, shared: HashFilter, crowded: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """The batch's pieces whose anchors may repeat: their bytes, and anchors, digests, rows and starts.

    Pieces of crowded anchors come as single strings, each under an anchor of its own that
    follows from the string. So equal ones still meet, and different ones go to many tasks.
    """
    pieces, found = [], [(np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for row, text in enumerate(batch.column("text").to_pylist()):
        raw = text.encode()
        anchors, first, last = anchored_pieces(raw)
        held = np.flatnonzero(shared.holds(anchors))
        anchors, first, last = anchors[held], first[held], last[held]
        single = np.isin(anchors, crowded)
        if single.any():
            parts = np.where(single, last - first + 1, 1)
            offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            anchors, single, first, last = (np.repeat(c, parts) for c in (anchors, single, first, last))
            first = first + offset
            last = np.where(single, first, last)
        pieces += [raw[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        found.append((anchors, single, np.full(len(first), row), first))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))
    anchors, single, rows, starts = (np.concatenate(c) for c in zip(*found, strict=True))
    anchors = np.where(single, anchors ^ digests, anchors)
    return pieces, [anchors.view(np.int64), digests.view(np.int64), rows, starts]


def first_owners(pieces: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For every string in every piece, the smallest owner of a piece that holds it.

    The pieces are dealt to shards, each gets a transform, and the transforms are merged. Strings
    that come out side by side without a difference in ``LENGTH`` bytes are equal.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum(sizes)
    cuts = [0, *(ends[np.searchsorted(ends, len(text) * i // SHARDS)] for i in range(1, SHARDS)), len(text)]
    shards = [transform(text[a:b], LENGTH) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
    order, groups = repeated(shards, LENGTH)

    piece = np.repeat(np.arange(len(pieces)), sizes)
    whole = np.arange(len(text)) + LENGTH <= ends[piece]  # strings that end within their piece
    owner = np.where(whole, owners[piece], np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(owner[order], groups)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    return [found[end - size : end - LENGTH + 1] for end, size in zip(ends, sizes, strict=True)]


def _each_once(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch, sorted by anchor and digest, with equal pieces as one row."""
    anchors, digests, firsts, lasts = (batch.column(c).to_numpy() for c in ("anchor", "digest", "first", "last"))
    begins = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (digests[1:] != digests[:-1])))
    if len(begins) >= len(anchors):
        return batch
    ends = [pa.array(np.minimum.reduceat(firsts, begins)), pa.array(np.maximum.reduceat(lasts, begins))]
    kept = batch.take(pa.array(begins))
    return pa.RecordBatch.from_arrays([*kept.columns[:3], *ends], kept.schema.names)


def _resolve(anchors: np.ndarray, digests: np.ndarray, pieces: pa.Array, firsts: np.ndarray, lasts: np.ndarray):
    """Rows ``anchor, digest, skip, strings, owner``: runs of strings in a piece with the same first owner.

    Runs that no document loses are left out. The input has all pieces of its anchors, sorted by anchor.
    """
    order = np.lexsort((digests, anchors))
    anchors, digests, firsts, lasts = anchors[order], digests[order], firsts[order], lasts[order]
    begins = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (digests[1:] != digests[:-1])))
    firsts, lasts = np.minimum.reduceat(firsts, begins), np.maximum.reduceat(lasts, begins)
    anchors, digests, kept = anchors[begins], digests[begins], order[begins]

    same = anchors[1:] == anchors[:-1]
    several = np.append(same, False) | np.append(False, same)
    lengths = pa.compute.binary_length(pieces).to_numpy(zero_copy_only=False)[kept]
    # A piece that is alone with its anchor shares no string with another one.
    alone = np.flatnonzero(~several & (firsts < lasts))
    out = [(anchors[alone], digests[alone], np.zeros(len(alone), np.int64), lengths[alone] - LENGTH + 1, firsts[alone])]
    shared = np.flatnonzero(several)
    if len(shared):
        owners = first_owners(pieces.take(pa.array(kept[shared])).to_pylist(), firsts[shared])
        lengths = np.array([len(o) for o in owners])
        owner, at = np.concatenate(owners), np.repeat(np.arange(len(owners)), lengths)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        begins = np.flatnonzero((offset == 0) | np.append(True, owner[1:] != owner[:-1]))
        strings = np.diff(np.append(begins, len(owner)))
        lost = owner[begins] < lasts[shared][at[begins]]
        begins, strings = begins[lost], strings[lost]
        row = shared[at[begins]]
        out.append((anchors[row], digests[row], offset[begins], strings, owner[begins]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "skip", "strings", "owner"])


def repeated_spans(docs: DataFrame, filter_bits: int, crowd: int) -> DataFrame:
    """``(doc_id, form, start, strings, owner)``: runs of strings in a text that document ``owner`` has too, and first.

    ``docs`` has ``doc_id`` (long), ``text``, ``form``, which tells texts with the same id apart, and
    ``copy``, a hash of id and text.
    """
    searched, copies = copied_texts(docs, max(filter_bits >> 2, SLICES * 8))
    searched = docs.sparkSession.sparkContext.broadcast(searched)

    def uncopied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(searched.value.holds(batch.column("copy").to_numpy().view(np.uint64))))

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in uncopied(batches):
            anchors = [np.unique(anchored_pieces(t.encode())[0]) for t in batch.column("text").to_pylist()]
            yield packed_keys(np.concatenate([np.zeros(0, np.uint64), *anchors]))

    shared = docs.sparkSession.sparkContext.broadcast(
        seen_twice(docs.select("text", "copy").mapInArrow(send_keys, KEYS_SCHEMA), filter_bits)
    )
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_anchors(docs, crowd))

    def send_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in uncopied(batches):
            pieces, (anchors, digests, rows, _) = suspects(batch, shared.value, crowded.value)
            if not pieces:
                continue
            # Equal pieces are sent once, with the smallest and the largest id that has them.
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[rows]
            order = np.lexsort((ids, digests, anchors))
            new = np.append(True, (np.diff(anchors[order]) != 0) | (np.diff(digests[order]) != 0))
            begins = np.flatnonzero(new)
            first, last = order[begins], order[np.append(begins[1:], len(order)) - 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[first]),
                    pa.array(digests[first]),
                    pa.array([pieces[i] for i in first], pa.binary()),
                    pa.array(ids[first]),
                    pa.array(ids[last]),
                ],
                ["anchor", "digest", "piece", "first", "last"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([_each_once(batch)])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            anchors = waiting.column("anchor").to_numpy()
            starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            # The last anchor may go on in the next batch.
            yield from merge_chunks(waiting.slice(0, starts[-1]), starts[:-1])
            waiting = waiting.slice(starts[-1])
        if waiting is not None:
            yield from merge_chunks(waiting, np.zeros(1, np.int64))

    def merge_chunks(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Whole anchors at a time, about ``MERGED_BYTES`` of text."""
        if not len(table):
            return
        table = table.combine_chunks()
        sizes = np.append(0, np.cumsum(pa.compute.binary_length(table.column("piece")).to_numpy()))
        chunk = sizes[starts] // MERGED_BYTES
        cuts = [*starts[np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))], len(table)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = table.slice(a, b - a).combine_chunks()
            numbers = [part.column(c).to_numpy() for c in ("anchor", "digest", "first", "last")]
            yield _resolve(numbers[0], numbers[1], part.column("piece").chunk(0), numbers[2], numbers[3])

    owned = (
        docs.select("doc_id", "text", "copy")
        .mapInArrow(send_pieces, "anchor long, digest long, piece binary, first long, last long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(merge, "anchor long, digest long, skip long, strings long, owner long")
    )

    def send_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in uncopied(batches):
            _, (anchors, digests, rows, starts) = suspects(batch, shared.value, crowded.value)
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(digests), batch.column("doc_id").take(rows), batch.column("form").take(rows), pa.array(starts)],
                ["anchor", "digest", "doc_id", "form", "start"],
            )

    places = docs.mapInArrow(send_places, "anchor long, digest long, doc_id long, form int, start long")
    return (
        places.join(owned, ["anchor", "digest"])
        .where(F.col("owner") < F.col("doc_id"))
        .select("doc_id", "form", (F.col("start") + F.col("skip")).alias("start"), "strings", "owner")
        .unionByName(copies)
    )


def cut_spans(raw: bytes, starts: np.ndarray, strings: np.ndarray) -> tuple[bytes, int, int]:
    """What stays of a text without the bytes that the runs of strings cover, how much went, and in how many spans."""
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + strings + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def remove_repeated(
    df: DataFrame,
    filter_bits: int = 1 << 28,
    text: str = "text",
    doc_id: str = "doc_id",
    into: str = "kept",
    crowd: int = 1 << 14,
) -> DataFrame:
    """Add what stays of each text without the passages that a document with a smaller id has too.

    Every byte goes that is covered by a string of 50 bytes which also starts in a document with
    a smaller id. Strings are judged on the texts as given and never reach across documents. Adds
    ``kept`` (binary: a cut can fall within a character), ``n_bytes``, ``n_removed`` and ``n_spans``.
    A null text counts as empty. Rows that share an id lose nothing to each other. Rows without id
    stay whole and take nothing from others. ``crowd`` bounds how many different pieces of text
    around one run of bytes are compared in one task.
    """
    docs = df.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.hash(text).alias("form")
    )
    docs = docs.withColumn("copy", F.xxhash64("doc_id", "text"))
    spans = (
        repeated_spans(docs, filter_bits, crowd)
        .groupBy(F.col("doc_id").alias("_id"), F.col("form").alias("_form"))
        .agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("strings").cast("int").alias("strings"))).alias("_spans"))
        .select("_id", "_form", F.col("_spans.start").alias("_starts"), F.col("_spans.strings").alias("_strings"))
    )

    def cut(texts: pa.Array, starts: pa.Array, strings: pa.Array) -> pa.Array:
        out = []
        for value, start, length in zip(texts.to_pylist(), starts, strings, strict=True):
            raw = (value or "").encode()
            kept = (raw, 0, 0)
            if start.is_valid:
                kept = cut_spans(raw, start.values.to_numpy().astype(np.int64), length.values.to_numpy().astype(np.int64))
            out.append((*kept, len(raw)))
        columns = zip(*out, strict=True) if out else [[]] * 4
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["kept", "removed", "spans", "bytes"]
        )

    udf = F.arrow_udf(cut, "kept binary, removed long, spans long, bytes long")
    same = (F.col(doc_id) == F.col("_id")) & (F.hash(text) == F.col("_form"))
    joined = df.join(spans, same, "left").withColumn("_cut", udf(F.col(text), F.col("_starts"), F.col("_strings")))
    added = {into: "kept", "n_bytes": "bytes", "n_removed": "removed", "n_spans": "spans"}
    others = [c for c in df.columns if c not in added]
    return joined.select(*others, *[F.col(f"_cut.{field}").alias(name) for name, field in added.items()])
