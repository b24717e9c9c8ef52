"""The trie of shared conversation beginnings, with subtree figures from an Euler tour.

Conversations that start with the same turns share those nodes of the trie, so a shared turn has to be stored or computed only once.
A node is recognised by a fingerprint of its turns: the sum of a strong hash of each turn and its position, so even a very long
conversation is fingerprinted in segments.

Figures of whole subtrees come without climbing the trie level by level. Each node gets an arc into it and an arc out of it; strung
together they are one tour around the trie, in which a subtree is the stretch between its two arcs. The tour is a linked list: its arcs are
ranked in blocks of neighbouring conversations first, then the few arcs that lead from block to block, and running sums along the
ranked tour give every subtree by a single subtraction.

Edge cases: a NULL role or text counts as empty; turns equal in all columns follow each other; a conversation without turns
belongs to the root alone; NULL conversation ids are left out; no conversations give no nodes; conversations of any length and
groups of any size are split. Columns other than those named are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.places import places_in_groups
from ledgerwatch.llm.tables import shuffle_partitions, written

#: Turns of one conversation that are summed in one go.
SEGMENT_TURNS = 4096
#: Arcs between blocks that one task may rank; a longer list is thinned out first.
LIST_LIMIT = 1_000_000
_PARTS = [f"part_{i}" for i in range(5)]


def numbered_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``position`` (from 1, by ``turn``, NULL first), ``role`` and ``text`` of every turn."""
    turns = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]).where("conv_id IS NOT NULL")
    placed = places_in_groups(turns, "conv_id", ["turn", "role", "text"])
    return placed.select("conv_id", (F.col("place") + 1).alias("position"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the fingerprint of its conversation up to it (``node``) and before it (``parent``)."""
    digest = F.sha2(F.concat_ws(":", "position", F.length("role"), "role", "text"), 256)
    hashed = turns.select("conv_id", "position", digest.alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    # Sums of 32-bit numbers fit into a long for two billion turns.
    parts = {p: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i, p in enumerate(_PARTS)}
    rows = written(hashed.withColumns(parts).withColumn("segment", F.floor((F.col("position") - 1) / SEGMENT_TURNS)).drop("digest"), "turn-hashes")
    so_far = Window.partitionBy("conv_id", "segment").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({f"sum_{p}": F.sum(p).over(so_far) for p in _PARTS})
    longer = rows.where(F.col("position") == SEGMENT_TURNS + 1).select("conv_id")
    if not longer.isEmpty():
        earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
        totals = rows.join(longer, "conv_id", "left_semi").groupBy("conv_id", "segment").agg(*[F.sum(p).alias(p) for p in _PARTS])
        before = totals.select("conv_id", "segment", *[F.sum(p).over(earlier).alias(f"before_{p}") for p in _PARTS])
        summed = summed.join(before, ["conv_id", "segment"], "left").withColumns({f"sum_{p}": F.col(f"sum_{p}") + F.coalesce(f"before_{p}", F.lit(0)) for p in _PARTS})
    return summed.select("conv_id", "position", "words", _key(F.col("position"), *[F.col(f"sum_{p}") for p in _PARTS]).alias("node"),
                         _key(F.col("position") - 1, *[F.col(f"sum_{p}") - F.col(p) for p in _PARTS]).alias("parent"))


def _key(*numbers):
    return F.substring(F.unhex(F.sha2(F.concat_ws(",", *numbers), 256)), 1, 16)


def _walk(arcs: np.ndarray, following: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each arc's path leaves ``arcs`` (sorted), and how many steps that takes; paths double in length each time."""
    place = np.minimum(np.searchsorted(arcs, following), len(arcs) - 1)
    inside = arcs[place] == following
    jump, length = np.where(inside, place, np.arange(len(arcs))), np.where(inside, steps, 0)
    while True:
        further = jump[jump]
        if np.array_equal(further, jump):
            return following[jump], length + steps[jump]
        length, jump = length + length[jump], further


def _walk_table(table: pa.Table) -> pa.Table:
    arcs, following, steps = (table.column(c).to_numpy() for c in ("arc", "next", "steps"))
    order = np.argsort(arcs)
    exits, lengths = _walk(arcs[order], following[order], steps[order])
    return pa.table({"arc": arcs[order], "next": exits, "steps": lengths, "leaves": exits == following[order]})


_LIST = "arc long, next long, steps long"
#: Follows the last arc of the tour.
_END = -1


def ranked_list(arcs: DataFrame, limit: int = LIST_LIMIT, seed: int = 0) -> DataFrame:
    """``arc`` and ``steps`` to the end of the list, given each arc's ``next`` (-1 at the end) and the ``steps`` up to it.

    While the list is too long for one task, each tossed-out arc is skipped by the one before it; no two neighbours go at once.
    """
    if arcs.limit(limit + 1).count() <= limit:
        return arcs.groupBy().applyInArrow(lambda t: _walk_table(t).select(["arc", "steps"]), "arc long, steps long")
    tossed = F.pmod(F.xxhash64("arc", F.lit(seed)), F.lit(2)) == 1
    before = arcs.where(~tossed).select(F.col("arc").alias("before"), F.col("steps").alias("gap"), F.col("next").alias("arc"))
    skipped = written(arcs.where(tossed).join(before, "arc"), "skipped-arcs")
    shorter = arcs.join(skipped.select("arc"), "arc", "left_anti") \
        .join(skipped.select(F.col("before").alias("arc"), F.col("next").alias("_next"), F.col("steps").alias("_steps")), "arc", "left") \
        .select("arc", F.coalesce("_next", "next").alias("next"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))
    ranked = written(ranked_list(written(shorter, "shorter-list"), limit, seed + 1), "ranked-arcs")
    return ranked.unionByName(skipped.join(ranked.select(F.col("arc").alias("before"), F.col("steps").alias("rank")), "before")
                              .select("arc", (F.col("rank") - F.col("gap")).alias("steps")))


def tour_positions(nodes: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """``arc`` and ``rank`` (arcs up to the end of the tour, itself included) of both arcs of every node.

    ``nodes`` has ``id``, ``range`` (the block of a node), and the ids ``first_child``, ``next_sibling`` and ``parent_id``, NULL where
    there is none. The arc into a node is twice its id, the arc out of it one more.
    """
    into = F.struct((2 * F.col("id")).alias("arc"), F.coalesce(2 * F.col("first_child"), 2 * F.col("id") + 1).alias("next"))
    out = F.struct((2 * F.col("id") + 1).alias("arc"), F.coalesce(2 * F.col("next_sibling"), 2 * F.col("parent_id") + 1, F.lit(_END)).alias("next"))
    arcs = nodes.select("range", F.explode(F.array(into, out)).alias("a")).select("range", "a.arc", "a.next", F.lit(1).cast("long").alias("steps"))
    local = written(arcs.groupBy("range").applyInArrow(_walk_table, f"{_LIST}, leaves boolean"), "tour-blocks")
    # The arcs that another block leads to, and the start of the tour, form the shorter list.
    entered = local.where("leaves").select(F.col("next").alias("arc")).unionByName(nodes.where("parent_id IS NULL").select((2 * F.col("id")).alias("arc")))
    heads = written(local.select("arc", "next", "steps").join(entered, "arc"), "tour-heads")
    ranks = ranked_list(heads, limit).select(F.col("arc").alias("next"), F.col("steps").alias("rest"))
    return local.join(ranks, "next", "left").select("arc", (F.col("steps") + F.coalesce("rest", F.lit(0))).alias("rank"))


def _ends_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node, which arrive in order and in pieces."""
    node, digest = None, None

    def closed(nodes: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    for batch in batches:
        nodes, digests = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield closed(nodes, digests)
    if node is not None:
        yield closed([node], [digest.hexdigest()])


def _ends(prefixes: DataFrame, members: DataFrame, root) -> DataFrame:
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "position").alias("node"))
    ends = members.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node"))
    # Pieces hold 1,024 ids at most, so thousands of equal conversations are joined in parallel.
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("node", F.shiftright("conv_id", 10).alias("piece")).agg(ids.alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_ends_digest, "node binary, ends_sha256 string")


def _linked(nodes: DataFrame) -> DataFrame:
    """Add the ids of each node's parent, first child and next sibling, the parent's ``conv_id`` and the number of children.

    Children are first grouped by block, so a node with very many of them is spread over the blocks.
    """
    chunks = nodes.where("parent IS NOT NULL").groupBy("parent", "range").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    children = chunks.groupBy("parent").agg(F.min("first").alias("first_child"), F.sum("size").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    links = chunks.withColumn("next_chunk", F.lead("first").over(Window.partitionBy("parent").orderBy("range"))).join(parents, "parent").drop("first", "size")
    siblings = Window.partitionBy("parent", "range").orderBy("id")
    return nodes.join(links, ["parent", "range"], "left") \
        .withColumn("next_sibling", F.coalesce(F.when(F.col("parent").isNotNull(), F.lead("id").over(siblings)), "next_chunk")) \
        .join(children.withColumnRenamed("parent", "node"), "node", "left").drop("next_chunk", "parent")


def prefix_trie(turns: DataFrame, members: DataFrame, list_limit: int = LIST_LIMIT) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (see ``numbered_turns``).

    ``members`` holds the distinct ``conv_id`` of all conversations, with or without turns. Returned are ``conv_id`` (the smallest that starts this
    way), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words not repeated in the subtree) and
    ``ends_sha256`` (digest of the ids of the conversations that end here).
    """
    root = _key(*[F.lit(0)] * (1 + len(_PARTS)))
    prefixes = written(_prefixes(turns), "prefixes")
    inner = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("position").alias("depth"), F.first("parent").alias("parent"),
                                         F.first("words").alias("words"))
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .withColumns({"node": root, "depth": F.lit(0).cast("long"), "parent": F.lit(None).cast("binary"), "words": F.lit(0).cast("long")})
    # Nodes of neighbouring conversations share a range, and ids rise with conversation and depth.
    ranged = inner.unionByName(top).repartitionByRange(shuffle_partitions(turns.sparkSession), "conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    numbered = written(ranged.withColumns({"id": F.monotonically_increasing_id(), "range": F.spark_partition_id()}), "trie-nodes")
    nodes = written(_linked(numbered), "trie-links")

    own = nodes.select("id", F.col("first_child").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    tour = written(tour_positions(nodes, list_limit).withColumn("id", F.shiftright("arc", 1)).join(own, "id")
                   .select("id", "rank", (F.col("arc") % 2 == 0).alias("into"), "leaf", "saved"), "tour")
    # Running sums from the end of the tour: a subtree is what lies between its two arcs.
    width = F.lit(1 + (tour.agg(F.max("rank")).first()[0] or 0) // shuffle_partitions(turns.sparkSession))
    weighted = tour.withColumns({c: F.when(F.col("into"), F.col(c)).otherwise(0) for c in ("leaf", "saved")}).withColumn("stretch", F.floor(F.col("rank") / width))
    later = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = weighted.groupBy("stretch").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))  # one row per partition
    offsets = totals.select("stretch", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after") for c in ("leaf", "saved")])
    running = Window.partitionBy("stretch").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    sums = weighted.select("id", "into", "stretch", *[F.sum(c).over(running).alias(c) for c in ("leaf", "saved")]).join(F.broadcast(offsets), "stretch")
    sign = F.when(F.col("into"), 1).otherwise(-1)
    subtrees = sums.groupBy("id").agg(F.sum(sign * (F.col("leaf") + F.col("leaf_after"))).alias("n_leaves"), F.sum(sign * (F.col("saved") + F.col("saved_after"))).alias("saved_tokens"))
    return nodes.join(subtrees, "id").join(_ends(prefixes, members, root), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
