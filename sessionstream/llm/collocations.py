"""Phrases whose words stand together far more often than by chance, for each language.

Only phrases that occur often enough count, and every part of such a phrase occurs as often. So a
sample of the texts proposes phrases, and one pass over all texts counts exactly those and the
border around them: phrases that were not proposed although both phrases one word shorter were.
Most of the border is rare, so phrases are counted by hash first, and only frequent hashes get their words.
Where the sample missed a frequent phrase, it or a part of it shows up in the border. A further pass then
counts all that such phrases are part of, which leaves none out. The result is exact whatever the sample was.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.llm.bloom import KEYS_SCHEMA, HashFilter, packed_keys, seen_twice
from sessionstream.llm.columns import text_of
from sessionstream.llm.ordered import looked_up

CHUNK = 1 << 18  # words that a task looks at together
PART = 1 << 20  # bytes of a text that are split into words together
MOST_FILTER_BITS = 1 << 30
COUNTS = "key long, lang string, phrase string, words int, count long"

_BREAK = b"\xff"  # stands in no UTF-8 text
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TOKENS = bytes.maketrans(string.ascii_uppercase.encode() + _BREAKS, string.ascii_lowercase.encode() + _BREAK * len(_BREAKS))
_BREAK_HASH = np.uint64(xxhash.xxh3_64_intdigest(_BREAK))
_FACTORS = np.random.default_rng(13).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def tokens(text: str) -> Iterator[list[bytes]]:
    """The words of a text and the breaks between its pieces, about a megabyte at a time."""
    data, start = text.encode().translate(_TOKENS), 0
    while start < len(data):
        end = start + PART
        if end < len(data):  # don't cut a word
            ends = [i for i in (data.find(b" ", end), data.find(b"\t", end), data.find(_BREAK, end)) if i >= 0]
            end = min(ends, default=len(data))
        yield data[start:end].replace(_BREAK, b" \xff ").split()
        start = end
    yield [_BREAK]


def phrase_keys(words: np.ndarray, places: np.ndarray, length: int, lang: str) -> np.ndarray:
    """A hash for the run of ``length`` words that starts at each place, from the hashes of the words."""
    keys = np.full(len(places), xxhash.xxh3_64_intdigest(lang.encode(), seed=length), np.uint64)
    for i in range(length):
        keys += words[places + i] * _FACTORS[i]
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def _found(words: list[bytes], old: int, lang: str, longest: int, known: HashFilter | None, missed: HashFilter | None) -> Iterator[tuple]:
    """``(length, keys, first places, counts)`` of the phrases to count that don't end among the ``old`` first words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    every = np.arange(len(words))
    breaks = np.where(hashes == _BREAK_HASH, every, len(words))
    room = np.minimum.accumulate(breaks[::-1])[::-1] - every  # words up to the next break
    held = np.ones(len(words) + 1, bool)  # whether the last filter holds the phrase one word shorter that starts here
    holds_missed = np.zeros(len(words) + 1, bool)
    for length in range(1, longest + 1):
        fits, both = room >= length, held[:-1] & held[1:]
        border = np.flatnonzero(fits & both)
        keys = phrase_keys(hashes, border, length, lang)
        if missed is not None:
            above = fits & (holds_missed[:-1] | holds_missed[1:])
            counted = np.flatnonzero(above & ~both)
            holds_missed[:-1] = above
            holds_missed[border[missed.holds(keys)]] = True
            counted_keys = phrase_keys(hashes, counted, length, lang)
        else:
            counted, counted_keys = border, keys
        if known is not None and length < longest:
            held[:] = False
            held[border[known.holds(keys)]] = True
        fresh = counted + length > old
        unique, first, counts = np.unique(counted_keys[fresh], return_index=True, return_counts=True)
        yield length, unique, counted[fresh][first], counts


def _counted(
    docs: DataFrame, longest: int, known: HashFilter | None, missed: HashFilter | None = None, named: HashFilter | None = None
) -> DataFrame:
    """Partial counts of phrases in ``docs`` (lang, text); one row without words counts all words of a language.

    ``known`` holds proposed phrases. Counted are all phrases of which it holds both that are one word
    shorter, and all single words. With ``missed``, only the others are, if a phrase of it is in them.
    Without ``known`` everything is counted. Phrases come by key only, or with ``named`` those that it
    holds, with their words.
    """
    filters = docs.sparkSession.sparkContext.broadcast((known, missed, named))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        old: dict[str, int] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            words = held[lang]
            known, missed, named = filters.value
            for length, keys, first, counts in _found(words, old.get(lang, 0), lang, longest, known, missed):
                phrases = None
                if named is not None:
                    often = named.holds(keys)
                    keys, first, counts = keys[often], first[often], counts[often]
                    phrases = [b" ".join(words[i : i + length]).decode() for i in first.tolist()]
                yield rows(lang, keys.view(np.int64), phrases, length, counts)
            fresh = len(words) - old.get(lang, 0) - words[old.get(lang, 0) :].count(_BREAK)
            yield rows(lang, np.zeros(1, np.int64), [""], 0, np.array([fresh]))
            held[lang] = words[-(longest - 1) :] if longest > 1 else []
            old[lang] = len(held[lang])

        waiting = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                lang = lang.as_py()
                for words in tokens(text.as_py()):
                    held.setdefault(lang, []).extend(words)
                    waiting += len(words)
                    if len(held[lang]) >= CHUNK:
                        waiting -= len(held[lang])
                        yield from flush(lang)
                if waiting >= 2 * CHUNK:
                    for lang in held:
                        yield from flush(lang)
                    held.clear()
                    old.clear()
                    waiting = 0
        for lang in held:
            yield from flush(lang)

    def rows(lang, keys, phrases, length, counts):
        texts = pa.nulls(len(keys), pa.string()) if phrases is None else pa.array(phrases, pa.string())
        langs = pa.array([lang] * len(keys), pa.string())
        columns = [pa.array(keys), langs, texts, pa.array(np.full(len(keys), length, np.int32)), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase", "words", "count"])

    return docs.mapInArrow(count, COUNTS)


def _filter_of(keys: DataFrame) -> HashFilter:
    """A filter of all values of ``key``, with at least 16 bits for each up to MOST_FILTER_BITS in all."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield packed_keys(np.repeat(batch.column(0).to_numpy().view(np.uint64), 2))

    bits = 1 << max(16, (16 * keys.count() - 1).bit_length())
    return seen_twice(keys.select("key").mapInArrow(pack, KEYS_SCHEMA), min(bits, MOST_FILTER_BITS))


def frequent_phrases(
    docs: DataFrame, least: int, longest: int, sample: float = 0.1, seed: int = 13
) -> tuple[DataFrame, DataFrame]:
    """All phrases of ``docs`` (lang, text) that occur at least ``least`` times in their language, and all word counts.

    The first table has ``key, lang, phrase, words, count``, the second ``lang, n``.
    """
    sampled = _counted(docs.sample(sample, seed), longest, None).where("words > 0").groupBy("key").agg(F.sum("count").alias("count"))
    # A quarter of what the sample should hold of a phrase that is just frequent: few are missed.
    proposed = checkpointed(sampled.where(F.col("count") >= max(2.0, least * sample / 4)).select("key"))
    known = _filter_of(proposed)

    def frequent(missed: HashFilter | None = None) -> DataFrame:
        # Phrases that share a key are summed up here, which only lets more of them through.
        keys = _counted(docs, longest, known, missed).where("words > 0").groupBy("key").agg(F.sum("count").alias("count"))
        named = _filter_of(checkpointed(keys.where(F.col("count") >= least).select("key")))
        counted = _counted(docs, longest, known, missed, named)
        summed = counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"), F.min("key").alias("key"))
        return checkpointed(summed.where((F.col("count") >= least) | (F.col("words") == 0)))

    found = frequent()
    phrases, totals = found.where("words > 0"), found.where("words = 0").select("lang", F.col("count").alias("n"))
    missed = checkpointed(phrases.join(proposed, "key", "left_anti").select("key"))
    if not missed.isEmpty():
        # A frequent phrase that was not counted holds one that the sample missed. So this closes the search.
        phrases = phrases.unionByName(frequent(_filter_of(missed)).where("words > 0"))
    return phrases, totals


def _scored(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase of two or more words, by its lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = frequent.where("words > 1").select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = checkpointed(
        cuts.withColumn("head", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ")).withColumn(
            "rest", F.array_join(F.slice(words, F.col("cut") + 1, F.col("words") - F.col("cut")), " ")
        )
    )
    counts = frequent.select("lang", "phrase", "count")
    cuts = checkpointed(looked_up(cuts, counts.toDF("lang", "head", "l"), ["lang", "head"]))
    cuts = checkpointed(looked_up(cuts, counts.toDF("lang", "rest", "r"), ["lang", "rest"]))
    cuts = looked_up(cuts, totals, ["lang"])
    a, l, r, n = (F.col(c).cast("decimal(19,0)") for c in "alrn")  # products pass 64 bits
    scored = cuts.withColumn("_over", a * n * F.lit(1000).cast("decimal(4,0)")).withColumn("_under", l * r)
    scored = scored.withColumn("score", F.expr("_over div _under"))
    lowest = F.min(F.struct("score", "cut", "l", "r"))
    return scored.groupBy("lang", "phrase", "a", "n").agg(lowest.alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def _standalone(scored: DataFrame, percent: int) -> DataFrame:
    """Without phrases that mostly occur as part of a longer one: at least ``percent`` of their occurrences.

    If any longer phrase takes that many, so does one that is a single word longer.
    """
    parts = F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))
    longer = scored.select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)
    return scored.join(longer, ["lang", "phrase"], "left").where(kept).drop("longer")


def collocations(
    df: DataFrame,
    least: int = 100,
    longest: int = 5,
    top: int = 2000,
    percent: int = 100,
    sample: float = 0.1,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase has 2 to ``longest`` words within a piece of text, which ends at ``.,;:!?`` and line
    ends. A to Z count as lower case. It counts if it occurs ``a >= least`` times. Cut in two, with
    parts that occur ``l`` and ``r`` times among the language's ``n`` words, it scores
    ``1000 * a * n / (l * r)``, rounded down; the lowest cut counts, the first one of several.
    Phrases that occur only inside one longer phrase are left out (see ``percent``).

    Returns ``lang, rank, phrase, a, l, r, n, score``; ties go by ``a``, then by phrase. A null
    language is ``und``; a null text is empty. ``sample`` is the part of the texts that proposes phrases:
    it affects the time only.
    """
    docs = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text_of(text).alias("text"))
    scored = checkpointed(_scored(*frequent_phrases(docs, least, longest, sample)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task ranks all phrases of one.
    of_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = _standalone(scored, percent).withColumn("rank", F.row_number().over(of_part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
