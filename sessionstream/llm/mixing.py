"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.llm.columns import WORD_PATTERN, text_of


def word_count(text: str = "text") -> Column:
    """The number of words in a text; 0 for a null one."""
    return F.regexp_count(text_of(text), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources take the weights in turn, by code point with null last. The targets share the
    sum of all sizes by weight. None passes ``max_repeats`` times its source's size: what it
    would get beyond goes to the others by weight, until none is above.

    That ends where every target is the smaller of its bound and ``level * weight`` with one
    ``level`` for all. Taken in order of bound / weight, sources are at their bound until the
    rest of the sum, shared by weight, no longer reaches the next bound.
    """
    everything = Window.partitionBy()  # one row per source, not per document
    in_order = everything.orderBy(F.col("source").isNull(), "source")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "_weight", F.element_at(turns, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("_bound", F.col("source_size") * F.lit(float(max_repeats)))

    by_ratio = everything.orderBy(F.col("_bound") / F.col("_weight"), F.col("source").isNull(), "source")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("_bound").over(earlier), F.lit(0.0))
    shared = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.withColumn("_level", rest / shared)
    reached = F.when(F.col("_level") * F.col("_weight") <= F.col("_bound"), F.col("_level"))
    level = F.max(reached).over(everything)
    return leveled.withColumn("target", F.least("_bound", F.coalesce(level * F.col("_weight"), F.col("_bound")))).select(
        "source", "source_size", "target"
    )


def _counted(df, weights, max_repeats, seed, text, doc_id, source, splits) -> DataFrame:
    """``df`` with ``_size``, ``_source_size``, ``_target`` and ``_copies`` (see ``plan_mix``)."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    offset = random.Random(seed).random()
    name = F.struct(F.col(source).isNull().alias("none"), F.coalesce(F.col(source), F.lit("")).alias("name"))
    # Eight length classes for each doubling of the length.
    length_class = F.floor(F.log2(F.col("_size") + F.lit(1)) * 8)
    part = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(splits))
    sized = (
        df.withColumn("_size", word_count(text)).withColumn("_source", name).withColumn("_block", length_class * splits + part)
    )
    blocks = sized.groupBy("_source", "_block").agg(F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_rows"))
    sizes = blocks.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(
        sizes.select(F.when(~F.col("_source.none"), F.col("_source.name")).alias("source"), "source_size"), weights, max_repeats
    ).select(
        F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("_source"),
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
    )
    before = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_source", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_source", "_block").orderBy("_size", F.col(doc_id))
    share = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    place = F.col("_start") + F.col("_place")
    crossed = F.floor(place * share + F.lit(offset)) - F.floor((place - 1) * share + F.lit(offset))
    return (
        sized.withColumn("_place", F.row_number().over(within))
        .join(starts.join(targets, "_source"), ["_source", "_block"])
        .withColumn("_copies", F.least(crossed, F.lit(max_repeats)).cast("int"))
        .select(*df.columns, "_size", "_source_size", "_target", "_copies")
    )


def plan_mix(
    df: DataFrame,
    weights: Sequence[float],
    max_repeats: int = 3,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    splits: int = 64,
) -> DataFrame:
    """Add how often each document is taken: ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken``.

    Within a source every document expects ``target / source_size`` copies. Those are summed
    up along the source's documents, from an offset on that ``seed`` draws from [0, 1), and a
    document is taken once for each whole number that its share of the sum crosses. So over all
    seeds every document is taken as often as expected, and the same seed repeats a mix.
    Documents run from short to long, so that each size is taken at the same rate and the words
    taken come close to the target. ``taken`` is ``size * copies``.

    The place of a document in its source is its place within a block plus the documents in
    earlier blocks. A block holds one of ``splits`` parts of a source's documents of about the
    same length, so no task sorts a whole source. A null source is a source of its own. A null
    or empty text has size 0 and takes part like any other.
    """
    planned = _counted(df, weights, max_repeats, seed, text, doc_id, source, splits)
    added = ("size", "source_size", "target", "copies", "taken")
    return planned.select(
        *[c for c in df.columns if c not in added],
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.col("_copies").alias("copies"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def mix_sources(
    df: DataFrame,
    weights: Sequence[float],
    max_repeats: int = 3,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    splits: int = 64,
) -> DataFrame:
    """The mixed documents: each row as often as ``plan_mix`` takes it, with the columns of ``df``."""
    planned = _counted(df, weights, max_repeats, seed, text, doc_id, source, splits)
    taken = planned.where(F.col("_copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*df.columns)
