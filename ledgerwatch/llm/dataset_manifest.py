"""Merkle trees over the rows of a dataset, with a witness for every row.

Each group of rows has a tree of its own: leaves in order, every 8 consecutive nodes hashed into one, until one is left. The
roots of the groups, in order of the group, form a last tree whose root stands for the whole dataset. A row's witness lists, level
by level, the digests to the left and to the right of its own path, so anyone who holds the root can check the row alone.

Leaves are appended in aligned runs of ``RUN`` at a time. Within a run, each node joins the open subtree of its level; when that is
complete, the witnesses of all leaves below it grow by their new siblings. The roots of the runs are then appended in the same
way, as leaves of the next level up, and what they learn about their siblings extends the witnesses below them. Only digests move
between levels, a 512th of them each time.

Edge cases: NULL and missing groups form a group of their own, which comes first; rows without an order value come first in their
group; rows equal in order and digest are interchangeable; a single leaf is its own root with an empty witness; an empty table has no
rows. Texts of any length are hashed where they are read. Other columns are carried along, whatever their names.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.places import places_in_groups
from ledgerwatch.llm.tables import written

FANOUT = 8
RUN_LEVELS = 3
RUN = FANOUT**RUN_LEVELS

_STEPS = "array<struct<left:string,right:string>>"
_STEP_TYPE = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and itself, or ``-`` where it is NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, witness: Column) -> Column:
    """The root that follows from a row's digest and its witness."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests of a witness, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class OpenSubtrees:
    """Appends nodes to a tree from left to right and extends the witnesses of the leaves as their siblings complete."""

    def __init__(self):
        self.levels: list[list[tuple[str, list[list[tuple[str, str]]]]]] = []

    def append(self, digest: str, witnesses: list[list[tuple[str, str]]], level: int = 0) -> None:
        """Add a node, given the witnesses of the leaves below it; they are extended in place."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((digest, witnesses))
        if len(self.levels[level]) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        siblings, self.levels[level] = self.levels[level], []
        digests = [d for d, _ in siblings]
        for place, (_, witnesses) in enumerate(siblings):
            step = ("".join(digests[:place]), "".join(digests[place + 1:]))
            for witness in witnesses:
                witness.append(step)
        self.append(hashlib.sha256("".join(digests).encode()).hexdigest(), [w for _, below in siblings for w in below], level + 1)

    def root(self, height: int | None) -> str:
        """Close what is open, up to ``height`` levels or, without one, until a single node is left."""
        level = 0
        while level < (len(self.levels) if height is None else height):
            above = any(self.levels[level + 1:])
            if height is None and not above and len(self.levels[level]) == 1:
                break
            if self.levels[level]:
                self._close(level)
            level += 1
        return self.levels[level][0][0]


def _grow(leaves: list[str], whole: bool) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and witnesses of one run; a run that is part of a larger tree always rises by ``RUN_LEVELS``."""
    tree, witnesses = OpenSubtrees(), [[] for _ in leaves]
    for leaf, witness in zip(leaves, witnesses, strict=True):
        tree.append(leaf, [witness])
    return tree.root(None if whole else RUN_LEVELS), witnesses


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grown = [_grow(leaves, whole)[0] for leaves, whole in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(grown, pa.string())], names=["tree", "place", "digest"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per leaf: its own witness within the run, followed by that of the run."""
    for batch in batches:
        rows = batch.column(batch.schema.get_field_index("rows"))
        for number, run in enumerate(batch.drop_columns(["rows"]).to_pylist()):
            _, witnesses = _grow(run["digests"], run["whole"])
            outer = [(s["left"], s["right"]) for s in run["outer"]]
            n, first = len(witnesses), run["place"] * RUN
            steps = [step for witness in witnesses for step in [*witness, *outer]]
            ends = list(itertools.accumulate((len(witness) + len(outer) for witness in witnesses), initial=0))
            pairs = pa.StructArray.from_arrays([pa.array([s[0] for s in steps], pa.string()), pa.array([s[1] for s in steps], pa.string())], fields=list(_STEP))
            yield pa.RecordBatch.from_arrays([
                pa.array([run["tree"]] * n, pa.int64()), pa.array(range(first, first + n), pa.int64()), rows[number].values, pa.array(run["digests"], pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs), pa.array([run["subroot"]] * n, pa.string()), pa.array([run["root"]] * n, pa.string())],
                names=["tree", "place", "row", "digest", "witness", "subroot", "root"])


def _witnesses(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Witness up to the root of the dataset for each node, given ``tree``, ``place`` in it (0, 1, ...), ``digest`` and ``row``.

    The roots of the trees are the leaves of the ``last`` tree.
    """
    ordered = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))  # RUN nodes at most
    runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("place")).agg(ordered.alias("nodes"))
    # A tree of one run ends where a single node is left; any other run rises to the level of its neighbours.
    several = nodes.where(F.col("place") == RUN).select("tree", F.lit(False).alias("whole"))
    runs = written(runs.join(several, "tree", "left").select("tree", "place", F.col("nodes.digest").alias("digests"), F.coalesce("whole", F.lit(True)).alias("whole"),
                                                             F.col("nodes.row").alias("rows")), "manifest-runs")
    roots = runs.drop("rows").mapInArrow(_roots, "tree long, place long, digest string").withColumn("row", F.lit(0))
    if not runs.where("place > 0").isEmpty():
        above = _witnesses(roots, last).select("tree", "place", F.col("witness").alias("outer"), "subroot", "root")
    elif not last:
        crown = _witnesses(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", "row"), last=True)
        above = crown.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("witness").alias("outer"), F.col("digest").alias("subroot"), "root")
    else:
        above = roots.select("tree", "place", F.array().cast(_STEPS).alias("outer"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    schema = T.StructType([T.StructField("tree", T.LongType()), T.StructField("place", T.LongType()), nodes.schema["row"], T.StructField("digest", T.StringType()),
                           T.StructField("witness", T.ArrayType(_STEP_TYPE)), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])
    return runs.join(above, ["tree", "place"]).mapInArrow(_extend, schema)


def with_witnesses(rows: DataFrame, group: Column, order: Column, digest: Column) -> DataFrame:
    """Add ``leaf`` (the row's digest), ``subroot`` (root of its group), ``root`` and ``witness``.

    The witness is an array of steps from the leaf to the root, each with the digests to the ``left`` and ``right`` of the path.
    Existing columns of the four names are replaced.
    """
    added = ["leaf", "subroot", "root", "witness"]
    leaves = rows.select(F.struct(*[c for c in rows.columns if c not in added]).alias("row"), group.alias("group"), order.alias("order"), digest.alias("digest"))
    placed = places_in_groups(leaves, "group", ["order", "digest"])
    names = placed.where("place = 0").select(F.lit(0).alias("group"), F.col("group").alias("order"))
    trees = places_in_groups(names, "group", ["order"]).select(F.col("order").alias("name"), F.col("place").alias("tree"))
    nodes = placed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select("tree", "place", "digest", "row")
    return _witnesses(nodes).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "witness")
