"""The tree of all openings that conversations share, for reusing what a model computed for them.

Each distinct run of first turns is a node. What lies below a node (how many ways the
conversations go on, and how much text is saved by handling shared turns once) is summed over an
Euler tour: a walk that enters and leaves every node once. The sums at both places differ by what
the node's subtree holds. Finding them takes rounds in the logarithm of the tour's length, not in
the depth of the tree, so one very long conversation costs no more than many short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.llm.columns import text_of
from sessionstream.llm.list_ranking import sums_to_end
from sessionstream.llm.ordered import looked_up, numbered

TURNS_A_PART = 1024
NODE = ["depth", "a", "b"]  # a node is known by its depth and two hashes of all its turns


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, up_a, up_b, size, last)``: the node that each turn leads to, and the one it comes from.

    A turn's hashes depend on its place, role and text; those of a node combine the hashes of its turns.
    """
    read = turns.select(
        "conv_id",
        "turn",
        text_of("role").alias("role"),
        F.xxhash64(text_of("role"), text_of("text")).alias("x"),
        F.xxhash64(F.lit(7), text_of("text"), text_of("role")).alias("y"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"),
    )
    placed = checkpointed(
        numbered(read, "conv_id", "turn", "role", "x", "y").select(
            "conv_id",
            F.col("place").alias("depth"),
            F.floor(F.col("place") / TURNS_A_PART).alias("part"),
            F.xxhash64("place", "x", "y").alias("x"),
            F.xxhash64("y", "place", "x").alias("y"),
            "size",
            (F.col("place") == F.col("places")).alias("last"),
        )
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("part_x"), F.bit_xor("y").alias("part_y"))
    starts = parts.select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(f"part_{v}").over(earlier), F.lit(0)).alias(f"start_{v}") for v in "xy"]
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("so_far_x", F.bit_xor("x").over(so_far))
        .withColumn("so_far_y", F.bit_xor("y").over(so_far))
        .join(starts, ["conv_id", "part"])
        .withColumn("a", F.col("so_far_x").bitwiseXOR(F.col("start_x")))
        .withColumn("b", F.col("so_far_y").bitwiseXOR(F.col("start_y")))
        .select(
            "conv_id",
            *NODE,
            F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
            F.col("b").bitwiseXOR(F.col("y")).alias("up_b"),
            "size",
            "last",
        )
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined ascending ``conv_id`` of each node's rows.

    Ids are joined by ranges, in many tasks. What is left for one task is to read a node's
    joined ranges in order, one at a time.
    """
    ranged = ends.repartitionByRange("conv_id").withColumn("range", F.spark_partition_id())
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")))
    joined = ranged.groupBy(*NODE, "range").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == at:
                    found.update(b",")
                else:
                    if at is not None:
                        done.append((*at, found.hexdigest()))
                    at, found = node, hashlib.sha256()
                found.update(ids.encode())
            yield rows(done)
        if at is not None:
            yield rows([(*at, found.hexdigest())])

    def rows(done):
        columns = list(zip(*done, strict=True)) if done else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])

    in_order = joined.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
    return in_order.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def _family(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's next sibling (``node, sibling``), and each parent's children (``node, child, n_children``).

    Siblings go by ``conv_id``, as nodes and their blocks do. The last one of a block is followed
    by the first one of the next block that has any, so no task needs all children of a node.
    """
    by_block = nodes.where("parent IS NOT NULL").groupBy("parent", "_block")
    blocks = by_block.agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("children"))
    following = blocks.select("parent", "_block", F.lead("head").over(Window.partitionBy("parent").orderBy("_block")).alias("next_head"))
    within = F.lead("node").over(Window.partitionBy("parent", "_block").orderBy("node"))
    siblings = (
        nodes.where("parent IS NOT NULL")
        .withColumn("sibling", within)
        .join(following, ["parent", "_block"])
        .select("node", F.coalesce("sibling", "next_head").alias("sibling"))
    )
    children = blocks.groupBy(F.col("parent").alias("node")).agg(F.min("head").alias("child"), F.sum("children").alias("n_children"))
    return siblings, children


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: node n is entered by element 2n and left by element 2n + 1."""

    def enter(node: str) -> Column:
        return F.col(node) * 2

    def leave(node: str) -> Column:
        return F.col(node) * 2 + 1

    leaf = F.col("child").isNull().cast("long")
    entered = F.struct(
        enter("node").alias("id"),
        F.coalesce(enter("child"), leave("node")).alias("next"),
        leaf.alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    left = F.struct(
        leave("node").alias("id"),
        F.coalesce(enter("sibling"), leave("parent")).alias("next"),
        F.lit(0).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
    )
    return nodes.select(F.inline(F.array(entered, left)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct run of first turns: how many conversations begin with it, and what lies below it.

    ``turns`` has ``conv_id`` (an integer; rows without one are left out), ``turn``, ``role`` and
    ``text``; other columns are ignored. Turns go by ``turn``, null first, then by role and a hash of
    the text; repeated rows are turns of their own. A null role or text is empty. ``conversations``
    may list ids (``conv_id``) that have no turns, which belong to the root only. Without any
    conversation there are no nodes, and the result is empty.

    * ``conv_id``: the smallest one that begins so; with ``depth`` (number of turns) it names the node
    * ``parent_conv_id``: the same of the node one turn shorter; null for the root, which has no turns
    * ``n_convs``, ``n_children``: conversations that begin so, and different next turns
    * ``n_leaves``: nodes without children in the subtree, itself included
    * ``saved_tokens``: bytes of text that need no second handling when all turns of the subtree
      that conversations share are handled once
    * ``ends_sha256``: digest of the ids of conversations that end here, for finding changed nodes
    """
    turns = turns.where(F.col("conv_id").isNotNull()).withColumn("conv_id", F.col("conv_id").cast("long"))
    ids = turns.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"))).distinct()
    ids = checkpointed(ids)
    prefixes = checkpointed(_prefixes(turns))

    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("size"))
    grouped = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("size").alias("size"),
        (F.min("depth") - 1).alias("up_depth"),
        F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"),
    )
    # Nodes are numbered by conversation, so that most links of the tour lead to a close number.
    everything = grouped.unionByName(root, allowMissingColumns=True)
    nodes = checkpointed(
        everything.repartitionByRange("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth")
        .withColumn("_block", F.spark_partition_id())
        .withColumn("node", F.monotonically_increasing_id())
    )
    parents = nodes.select(
        F.col("depth").alias("up_depth"),
        F.col("a").alias("up_a"),
        F.col("b").alias("up_b"),
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    below_root = looked_up(nodes.where("depth > 0"), parents, ["up_depth", "up_a", "up_b"])
    nodes = checkpointed(below_root.unionByName(nodes.where("depth = 0"), allowMissingColumns=True))
    siblings, children = _family(nodes)
    nodes = checkpointed(nodes.join(siblings, "node", "left").join(children, "node", "left"))

    sums = sums_to_end(_tour(nodes), ["n_leaves", "saved_tokens"])
    below = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        *[(F.max(v) - F.min(v)).alias(v) for v in ("n_leaves", "saved_tokens")]
    )
    turnless = ids.join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = prefixes.where("last").select(*NODE, "conv_id").union(turnless.select(zero, zero, zero, "conv_id"))
    return (
        nodes.join(below, "node")
        .join(_end_digests(ends), NODE, "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
