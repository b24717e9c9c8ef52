"""Shared steps of the near-duplicate operators: minwise signatures, bounded groups, exact links and components.

Sets of shingles are compared only inside groups of bounded size. A group that is too large is branched again by
further minwise values, so sets that differ drift apart while similar ones stay together. Inside a group all
sets are compared exactly; the links found are stored as a star around the smallest id of each linked part, which keeps
what is connected and never writes all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import written
from ledgerwatch.llm.text_arrays import mix

#: Sets that one group compares exhaustively. Every level of branching asks for more trees, so comparing a thousand sets
#: costs far less than parting them.
GROUP_LIMIT = 2048
#: Elements of a group's sets that are counted at a time.
COUNTED_ELEMENTS = 2_000_000
#: Levels of branching before a group of almost equal sets is cut into blocks around a common member.
MAX_DEPTH = 24


def minwise_seeds(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)


def minwise_signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of each seeded hash over the set, as signed 32-bit numbers."""
    out = np.full(len(seeds), np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(shingles), 4096):  # small blocks stay in the processor's cache
        block = shingles[i:i + 4096, None] * seeds[None, :]
        np.minimum(out, (block >> np.uint64(32)).astype(np.uint32).min(axis=0), out=out)
    return out.view(np.int32)


def set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that equal sets share."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles + np.uint64(0xD1B54A32D192ED03)).sum(dtype=np.uint64)]).tobytes()


def trees_needed(percent: int, depth: int, places: int, missed: float) -> int:
    """How many trees miss a pair at the threshold with a probability of ``missed`` at most, when large nodes are branched ``depth`` times.

    Of ``places`` signature values a pair shares a binomial number; each branching keeps the pair together on that share of its branches.
    """
    two = 100 / percent - 1  # how often a node has a second branch
    odds = []
    for equal in range(places + 1):
        share, lost = equal / places, 0.0
        for _ in range(depth):
            apart = 1 - share + share * lost
            lost = (1 - two) * apart + two * apart * apart
        odds.append((math.comb(places, equal) * (percent / 100) ** equal * (1 - percent / 100) ** (places - equal), 1 - share + share * lost))
    trees = 1
    while sum(p * miss ** trees for p, miss in odds) > missed:
        trees += 1
    return trees


def bounded_groups(members: DataFrame, signatures: DataFrame, branching: float, limit: int = GROUP_LIMIT,
                   max_depth: int = MAX_DEPTH) -> tuple[DataFrame, DataFrame, int]:
    """Split groups until none exceeds ``limit``. Returns the groups, the items that were in a group too large, and the levels of branching.

    ``members`` has ``group`` (long), ``item`` and ``known``, the linked part that the item is known to belong to; groups within one part
    are dropped. ``signatures`` has ``item`` and ``signature`` (array of int). A group that is
    too large picks one or two places of the signature, ``branching`` on average, and each member moves on to
    the group of its value there. Groups still too large after ``max_depth`` levels hold almost equal sets; they are cut into
    blocks that all contain the group's smallest item, so members stay connected through it.
    """
    width = F.size("signature")
    finished = crowded = None
    for depth in range(max_depth + 1):
        sizes = members.groupBy("group").agg(F.count("*").alias("_size"), F.min("known").alias("_low"), F.max("known").alias("_high")).where("_low != _high")
        sized = written(members.join(sizes.select("group", "_size"), "group"), "groups")
        small = sized.where(F.col("_size") <= limit).select("group", "item", "known")
        finished = small if finished is None else finished.unionByName(small)
        large = sized.where(F.col("_size") > limit)
        crowded = large.select("item").distinct() if crowded is None else crowded
        if large.isEmpty():
            return finished, crowded, depth
        if depth == max_depth:
            blocks = F.ceil(F.col("_size") / (limit - 1)).cast("int")
            block = lambda b: F.xxhash64("group", b)
            heads = large.groupBy("group", "_size").agg(F.min(F.struct("item", "known")).alias("_first"))
            rest = large.join(heads.select("group", "_first"), "group").where("item != _first.item").select(block(F.pmod(F.xxhash64("item"), blocks).cast("int")).alias("group"), "item", "known")
            heads = heads.select(F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_block"), "group", "_first.*")
            return finished.unionByName(rest).unionByName(heads.select(block(F.col("_block")).alias("group"), "item", "known")), crowded, depth
        branches = F.when(F.pmod(F.xxhash64("group", F.lit(-1)), F.lit(1000)) < int(1000 * (branching - 1)), 2).otherwise(1)
        branched = large.join(signatures, "item").withColumn("_branch", F.explode(F.sequence(F.lit(1), branches)))
        place = F.pmod(F.xxhash64("group", "_branch"), width).cast("int")
        members = branched.select(F.xxhash64("group", "_branch", F.get("signature", place)).alias("group"), "item", "known")


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal ``key`` together, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and len(keys) and waiting[-1].column(batch.schema.get_field_index(key))[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        edges = [0, *cuts.tolist(), len(keys)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            waiting.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def by_group(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str, key: str = "group") -> DataFrame:
    """Apply ``work`` to the rows of each (bounded) group, many groups to a task."""
    def run(batches):
        for table in _runs(batches, key):
            out = work(table)
            if out is not None and out.num_rows:
                yield out

    return rows.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)


def _parts(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links the smallest member that each member reaches."""
    label = np.arange(len(linked), dtype=np.int32)
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, label[None, :], np.int32(len(label))).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _equal_places(rows: np.ndarray) -> np.ndarray:
    """For each pair of signatures (at most 255 places) in how many places they agree; 16 bits of each value are compared."""
    places = np.ascontiguousarray(rows.astype(np.uint16).T)
    equal = np.zeros((len(rows), len(rows)), dtype=np.uint8)
    for start in range(0, len(rows), 128):  # small blocks stay in the processor's cache
        block = equal[start:start + 128]
        for place in places:
            block += place[start:start + 128, None] == place[None, :]
    return equal


def likely_groups(groups: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Keep only members whose signature resembles that of another member by at least ``least``.

    Groups are renamed by their members, so trees that found the same documents send them on once. Members that are all
    ``known`` to be linked are dropped.
    """
    def work(table: pa.Table) -> pa.RecordBatch | None:
        items = table["item"].to_numpy()
        rows = np.stack(table["signature"].to_numpy())
        label = _parts(_equal_places(rows) >= least * rows.shape[1])
        _, label, count = np.unique(label, return_inverse=True, return_counts=True)
        name = np.zeros(len(count), dtype=np.uint64)
        np.add.at(name, label, mix(items.astype(np.uint64) + np.uint64(1)))
        known = table["known"].to_numpy()
        low, high = np.full(len(count), known.max()), np.full(len(count), known.min())
        np.minimum.at(low, label, known)
        np.maximum.at(high, label, known)
        kept = (low < high)[label]
        return pa.RecordBatch.from_arrays([pa.array(name[label][kept].view(np.int64)), pa.array(items[kept])], names=["group", "item"])

    return by_group(groups.join(signatures, "item"), work, "group long, item long").distinct()


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    n = len(sets)
    common = np.zeros((n, n), dtype=np.int32)
    slices = np.uint64(1 + sum(map(len, sets)) // COUNTED_ELEMENTS)
    for k in range(int(slices)):
        _add_shared(common, [s[s % slices == k] for s in sets] if slices > 1 else sets)
    common[np.arange(n), np.arange(n)] = [len(s) for s in sets]
    return common


def _add_shared(common: np.ndarray, sets: list[np.ndarray]) -> None:
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    owner, (_, element) = owner[shared], np.unique(element[shared], return_inverse=True)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    elements = int(element[-1]) + 1 if len(element) else 0
    width = max(1, min(8192, (1 << 22) // n, elements))  # most groups are small
    for start in range(0, elements, width):
        a, b = np.searchsorted(element, [start, start + width])
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[a:b], element[a:b] - start] = 1
        common += (has @ has.T).astype(np.int32)


def exact_links(sets: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets (``group``, ``item``, ``shingles``) of each group; return links ``item``, ``other``.

    Two sets are linked when 100 * |intersection| >= ``percent`` * |union|.
    """
    def work(table: pa.Table) -> pa.RecordBatch | None:
        items = table["item"].to_numpy()
        parts = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["shingles"]]
        order = np.argsort(items, kind="stable")
        items, parts = items[order], [parts[i] for i in order]
        common = _shared_counts(parts)
        size = np.diag(common)
        label = _parts((100 + percent) * common >= percent * (size[:, None] + size[None, :]))
        away = items[label] != items
        return pa.RecordBatch.from_arrays([pa.array(items[away]), pa.array(items[label][away])], names=["item", "other"])

    return by_group(sets, work, "item long, other long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item reaches: ``item``, ``component``.

    Large-star and small-star steps in turn: each hangs the neighbours of an item on the smallest of them, until every
    component is a star. The number of rounds grows with the logarithm of the component size.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("item"), F.least(a, b).alias("other"))
    edges = written(links.select(pair("item", "other").alias("e")).select("e.*").where("item != other").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("item"), F.col("item").alias("other")))
        lowest = both.groupBy("item").agg(F.least(F.min("other"), F.first("item")).alias("low"))
        large = both.where("other > item").join(lowest, "item").select(F.col("other").alias("item"), F.col("low").alias("other")).distinct()
        lowest = large.groupBy("item").agg(F.min("other").alias("low"))
        small = large.join(lowest, "item").select(F.explode(F.array("item", "other")).alias("item"), F.col("low").alias("other"))
        edges = written(small.where("item != other").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("item", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select("item", F.col("other").alias("component"))
        seen = state
