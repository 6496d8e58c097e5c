"""Link documents whose word n-grams overlap by a given share, and group what is linked.

The set of a document holds its distinct runs of five words. Two sets that overlap enough share
some of their rarest members, so only those few (the prefix) are used to find pairs, and only if a
second document may have them too. Pairs whose sizes, places in the prefix or sketches of the whole
sets already rule out enough overlap are dropped before their sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.llm.bloom import KEYS_SCHEMA, packed_keys, seen_twice
from sessionstream.llm.components import connected_components
from sessionstream.llm.parts import in_parts
from sessionstream.llm.stored import stored
from sessionstream.llm.tables import TABLE_SCHEMA, summed_table, table_rows

WORDS = 5
FREQUENCIES = 1 << 20
SHARED = 4  # prefix members that two documents must share to be compared
SKETCH = [f"sketch_{i}" for i in range(8)]  # columns of 64 bits each
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Hashes of the distinct runs of five words, sorted. Fewer words are one run; no words are none.

    Words are separated by white space, and A to Z count as lower case.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - WORDS + 1)
    mixed = np.full(runs, min(len(words), WORDS), np.uint64)
    for i, factor in enumerate(_FACTORS[: len(words)]):
        mixed += hashes[i : i + runs] * factor
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def least_overlap(size: int, percent: int) -> int:
    """How many members a set of this size shares with any that it links to, at least."""
    return -(-percent * size // 100)


def prefix(members: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The rarest members, in order: as many as it takes for any linked set to have SHARED of them among its own.

    (Or as many as the two share at all, if that is less.)

    Any order that is the same for all documents gives every link. This one goes by how often a
    member's slot of the frequency table was counted, then by hash.
    """
    order = np.argsort(frequency[members >> np.uint64(44)], kind="stable")
    return members[order[: len(members) - least_overlap(len(members), percent) + SHARED]]


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of all their members."""
    least = -(-percent * (len(a) + len(b)) // (100 + percent))
    return _most_common(a, b, 3) >= least and len(np.intersect1d(a, b, assume_unique=True)) >= least


def sketch(members: np.ndarray) -> np.ndarray:
    """For every place of a fixed number of bits, whether an odd number of members falls on it.

    A member that only one of two sets has turns one bit, so the sketches of two sets differ in
    no more bits than there are such members.
    """
    places = (members % np.uint64(64 * len(SKETCH))).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * len(SKETCH)) & 1).view(np.int64)


def _most_common(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """A bound on the overlap of two sorted sets, from how many members fall on either side of a pivot."""
    if not depth or not len(a) or not len(b):
        return min(len(a), len(b))
    middle = len(b) // 2
    split = int(np.searchsorted(a, b[middle]))
    return _most_common(a[:split], b[:middle], depth - 1) + _most_common(a[split:], b[middle:], depth - 1)


def _describe(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``(doc_id, size, digest)`` of every document's set, and how often each slot of members occurs."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FREQUENCIES, np.int64)
        for batch in in_parts(batches):
            sets = [shingles(t) for t in batch.column("text").to_pylist()]
            table += np.bincount((np.concatenate([np.zeros(0, np.uint64), *sets]) >> np.uint64(44)).astype(np.int64), minlength=FREQUENCIES)
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            sizes, none = pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(digests, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], names
            )
        rows = table_rows(table)
        none = pa.nulls(len(rows))
        yield pa.RecordBatch.from_arrays(
            [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), *rows.columns], names
        )

    names = ["doc_id", "size", "digest", "slice", "numbers"]
    both = checkpointed(docs.mapInArrow(describe, f"doc_id long, size long, digest binary, {TABLE_SCHEMA}"))
    counts = summed_table(both.where(F.col("slice").isNotNull()).select("slice", "numbers"), FREQUENCIES)
    # In 65,536 steps, of which an average slot takes 64: enough to tell common members apart.
    frequency = np.minimum(counts // max(1, int(counts.mean()) // 64), 65_535).astype(np.uint16)
    return both.where(F.col("slice").isNull()).select("doc_id", "size", "digest"), frequency


def _prefixes(docs: DataFrame, frequency: np.ndarray, percent: int) -> DataFrame:
    """``(digest, size, members)``: the packed prefix of every set."""
    frequency = docs.sparkSession.sparkContext.broadcast(frequency)

    def find_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[bytes] = set()  # a task sends equal sets once
        for batch in in_parts(batches):
            found = []
            for text in batch.column("text").to_pylist():
                members = shingles(text)
                digest = xxhash.xxh3_128_digest(members.tobytes())
                if len(members) and digest not in met:
                    met.add(digest)
                    found.append((digest, len(members), prefix(members, frequency.value, percent).tobytes()))
            columns = zip(*found, strict=True) if found else ([], [], [])
            types = (pa.binary(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["digest", "size", "members"]
    return docs.select("text").mapInArrow(find_prefixes, "digest binary, size long, members binary")


def _postings(prefixes: DataFrame, filter_bits: int) -> DataFrame:
    """``(member, digest, size, place)`` for the prefix members that more than one set may have."""

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "members"):
            yield packed_keys(np.frombuffer(b"".join(batch.column("members").to_pylist()), np.uint64))

    keys = prefixes.select("members").mapInArrow(send_keys, KEYS_SCHEMA)
    shared = prefixes.sparkSession.sparkContext.broadcast(seen_twice(keys, filter_bits))

    def send_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "members"):
            sets = [np.frombuffer(m, np.uint64) for m in batch.column("members").to_pylist()]
            lengths = [len(members) for members in sets]
            members = np.concatenate([np.zeros(0, np.uint64), *sets])
            places = np.arange(len(members)) - np.repeat(np.cumsum([0, *lengths])[:-1], lengths)
            held = np.flatnonzero(shared.value.holds(members))
            owner = pa.array(np.repeat(np.arange(len(sets)), lengths)[held])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(members[held].view(np.int64)),
                    batch.column("digest").take(owner),
                    batch.column("size").take(owner),
                    pa.array(places[held].astype(np.int64)),
                ],
                ["member", "digest", "size", "place"],
            )

    rows = prefixes.mapInArrow(send_postings, "member long, digest binary, size long, place long")
    return rows.groupBy("member", "digest").agg(F.first("size").alias("size"), F.first("place").alias("place"))


def _of_several(postings: DataFrame, holder: str) -> DataFrame:
    """The postings of members that more than one ``holder`` has."""
    held = postings.groupBy("member").agg(F.min(holder).alias("low"), F.max(holder).alias("high"))
    return postings.join(held.where("low < high").select("member"), "member")


def _needed(percent: int):
    """How many members two linked sets share, at least."""
    return F.ceil((F.col("size") + F.col("other.size")) * percent / (100 + percent))


def _may_link(percent: int):
    """Whether two postings of one member leave room for enough overlap, by size and by place."""
    size, other, least = F.col("size"), F.col("other.size"), _needed(percent)
    before = F.least("place", "other.place")
    after = F.least(size - F.col("place"), other - F.col("other.place"))
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (before + after >= least)


def _alike(percent: int):
    """Whether the sketches of two sets leave room for enough overlap."""
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other.{c}"))) for c in SKETCH), F.lit(0))
    return differing <= F.col("size") + F.col("other.size") - 2 * _needed(percent)


def link_groups(
    df: DataFrame,
    percent: int = 80,
    filter_bits: int = 1 << 28,
    rounds: int = 2,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``df``.

    Two documents link when they share at least ``percent`` of the five-word runs that either
    has. A component holds all that is reachable by links and is named by its smallest id. A
    document without words links to nothing. Rows that share an id are joined with all that any
    of them links to; rows without id have no component.

    Equal sets are one from the start. Large groups of near copies would still give a pair for
    any two, so pairs are found in rounds: every set is compared with one set of each round's
    choice, and what links is merged. After ``rounds`` rounds all remaining pairs between
    different components are compared, so no component is missed. ``filter_bits`` bounds what
    tasks get to know about shared prefix members (32 MB by default, see ``seen_twice``).
    """
    docs = df.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    described, frequency = _describe(docs)
    sets = described.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("id"))
    with (
        stored(_prefixes(docs, frequency, percent)) as prefixes,
        stored(_postings(prefixes, filter_bits).join(sets, "digest").select("member", "id", "size", "place")) as found,
    ):
        postings = checkpointed(_of_several(found, "id"))
    enough = F.count(F.lit(1)) >= F.least(F.lit(SHARED), F.ceil(F.first("size") * percent / 100))
    wanted = checkpointed(postings.groupBy("id").agg(enough.alias("enough")).where("enough").select("id"))

    # Sets are only made where a filter of the wanted ids lets a document through, so no text moves.
    def send_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield packed_keys(np.repeat(batch.column("id").to_numpy().view(np.uint64), 2))

    compared = df.sparkSession.sparkContext.broadcast(seen_twice(wanted.mapInArrow(send_ids, KEYS_SCHEMA), filter_bits >> 3))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids = batch.column("doc_id")
            rows = np.flatnonzero(compared.value.holds(ids.to_numpy().view(np.uint64)))
            sets = [shingles(batch.column("text")[row].as_py()) for row in rows.tolist()]
            sketches = np.array([sketch(s) for s in sets], np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array([s.tobytes() for s in sets], pa.binary()), *map(pa.array, sketches.T.copy())],
                ["id", "members", *SKETCH],
            )

    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        sets = zip(*((np.frombuffer(s.as_buffer(), np.uint64) for s in side) for side in (lefts, rights)), strict=True)
        return pa.array([linked(a, b, percent) for a, b in sets], pa.bool_())

    link_udf = F.arrow_udf(compare, "boolean")

    def shared_enough(found: DataFrame) -> DataFrame:
        """``(id, other_id, shared)`` of pairs that were found by enough members."""
        counted = found.groupBy("id", F.col("other.id").alias("other_id")).agg(
            F.count(F.lit(1)).alias("shared"), F.min(_needed(percent)).alias("needed")
        )
        return counted.where(F.col("shared") >= F.least(F.lit(SHARED), F.col("needed")))

    def merged(groups: DataFrame, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """``groups`` after comparing ``pairs`` (id, other_id) and joining the groups of those that link."""
        found = (
            pairs.join(members.withColumnRenamed("members", "left"), "id")
            .join(members.select(F.col("id").alias("other_id"), F.col("members").alias("right")), "other_id")
            .where(link_udf("left", "right"))
        )
        links = (
            found.select("id", "other_id")
            .join(groups, "id")
            .select("other_id", F.col("group").alias("a"))
            .join(groups.select(F.col("id").alias("other_id"), F.col("group").alias("b")), "other_id")
        )
        links = checkpointed(links.select("a", "b").distinct())
        if links.isEmpty():
            return groups
        moved = connected_components(links).select(F.col("id").alias("group"), "component")
        joined = groups.join(moved, "group", "left").select("id", F.coalesce("component", "group").alias("group"))
        return checkpointed(joined)

    groups = checkpointed(wanted.select("id", F.col("id").alias("group")))
    as_other = F.struct("id", "group", "size", "place")
    with (
        stored(docs.mapInArrow(pack, "id long, members binary" + "".join(f", {c} long" for c in SKETCH)), "id") as packed_sets,
        stored(postings.join(wanted, "id"), "id") as postings,
    ):
        members = packed_sets.select("id", "members")
        for number in range(rounds):
            placed = postings.join(groups, "id")
            # One set of each member's, another one each round, is what the others are compared with.
            drawn = F.struct(F.xxhash64("group", F.lit(number)).alias("draw"), as_other.alias("set"))
            chosen = placed.groupBy("member").agg(F.min(drawn)["set"].alias("other"))
            near = shared_enough(placed.join(chosen, "member").where((F.col("group") != F.col("other.group")) & _may_link(percent)))
            pairs = near.groupBy("id").agg(F.max_by("other_id", F.struct("shared", "other_id")).alias("other_id"))
            before, groups = groups, merged(groups, pairs, members)
            if groups is before:
                break

        placed = _of_several(postings.join(groups, "id"), "group").join(packed_sets.select("id", *SKETCH), "id")
        others = placed.select("member", F.struct("id", "group", "size", "place", *SKETCH).alias("other"))
        different = F.col("group") < F.col("other.group")
        rest = placed.join(others, "member").where(different & _may_link(percent) & _alike(percent))
        groups = merged(groups, shared_enough(rest).select("id", "other_id"), members)

    named = sets.join(groups, "id", "left").select("digest", F.coalesce("group", "id").alias("component_id"))
    found = described.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return found
