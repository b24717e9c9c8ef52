"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its runs of five words. Several independent trees branch the documents: a node picks places of
the minwise signature, and documents with the same value there move on to the same child. Similar documents share most
values, so they end in the same small node of some tree; there they are compared exhaustively, first by signature and
then by their full sets. Linked documents form groups with the smallest id as their name.

Documents that share a template crowd the same nodes. Each further branching of a crowded node can part similar documents, so
such documents go through more trees, as many as the depth of their nodes asks for.

Edge cases: a text with fewer words than a shingle is one shingle of all its words; texts without words and NULL texts have
an empty set and link with nothing; equal sets are collapsed first, so thousands of copies cost as much as one;
rows that repeat an id count as one document; rows without an id stand alone.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import similar_sets
from ledgerwatch.llm.tables import read_table, written
from ledgerwatch.llm.text_arrays import LOWER, NOT_SPACE, byte_slices, running_sums, shingle_hashes, substring_hashes, word_bounds


@dataclass(frozen=True)
class NearDuplicateConfig:
    """A pair at the threshold is missed by one tree in ``1 - percent/100`` of cases where nodes are small, by all of them in that to the power of ``trees``."""

    shingle_words: int = 5
    percent: int = 80
    trees: int = 6
    #: Share of pairs at the threshold that may be missed in crowded nodes; more trees are added until it holds.
    missed: float = 1e-3
    signature: int = 64
    #: Least share of equal signature values for an exact comparison: the threshold less four standard errors and more.
    slack: float = 0.2


def document_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    sets: list[np.ndarray] = []
    for first, end, data, offsets in byte_slices(texts):
        data = LOWER[data]
        starts, ends, row = word_bounds(data, offsets, NOT_SPACE)
        words = substring_hashes(running_sums(data), starts, ends)
        shingles = shingle_hashes(words, shingle_words)
        for i in range(end - first):
            n = row[i + 1] - row[i]
            sets.append(np.unique(shingles[row[i]:row[i] + n - shingle_words + 1]) if n >= shingle_words else shingle_hashes(words[row[i]:row[i + 1]], n) if n else words[:0])
    return sets


def near_duplicate_groups(documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    seeds = similar_sets.minwise_seeds(config.signature)
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def summarise(batches):
        for batch in batches:
            sets = document_shingles(batch.column(1), config.shingle_words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([similar_sets.set_key(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([similar_sets.minwise_signature(s, seeds) if len(s) else None for s in sets], pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_key", "signature"])

    summary = written(source.mapInArrow(summarise, "doc_id long, n_shingles long, set_key binary, signature array<int>"), "shingle-sets")
    compared = summary.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = written(compared.groupBy("set_key", "signature").agg(F.min("doc_id").alias("item")), "set-classes")
    signatures = classes.select("item", "signature")

    def grow(members: DataFrame, first: int, end: int) -> tuple[DataFrame, DataFrame, int]:
        """Likely groups of the trees ``first`` to ``end``, the documents in crowded nodes, and the depth of those nodes."""
        roots = F.array(*[F.xxhash64(F.lit(tree), F.get("signature", F.lit(tree % config.signature))) for tree in range(first, end)])
        rows = members.join(signatures, "item").select(F.explode(roots).alias("group"), "item", "known")
        nodes, crowded, depth = similar_sets.bounded_groups(rows, signatures, 100 / config.percent)
        return similar_sets.likely_groups(nodes, signatures, config.percent / 100 - config.slack), crowded, depth

    def full_sets(batches):
        for batch in batches:
            sets = document_shingles(batch.column(1), config.shingle_words)
            groups = batch.column(2).to_pylist()
            for item, shingles, own in zip(batch.column(0).to_pylist(), sets, groups, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array([item] * len(own), pa.int64()), pa.array([shingles.tobytes()] * len(own), pa.binary())],
                                                 names=["group", "item", "shingles"])

    def compare(likely: DataFrame) -> DataFrame:
        wanted = written(likely.groupBy("item").agg(F.collect_list("group").alias("groups")), "likely-groups")
        # The list of likely documents grows with the corpus, so it is never broadcast.
        candidates = source.where("text IS NOT NULL").join(wanted.withColumnRenamed("item", "doc_id").hint("merge"), "doc_id").select("doc_id", "text", "groups")
        return written(similar_sets.exact_links(candidates.mapInArrow(full_sets, "group long, item long, shingles binary"), config.percent), "set-links")

    likely, crowded, depth = grow(classes.select("item", F.col("item").alias("known")), 0, config.trees)
    links = compare(likely)
    found = similar_sets.components(links)
    if depth:
        # What is linked by now need not be found again, so the next trees show how deep the nodes of other documents are.
        members = written(crowded.join(found, "item", "left").select("item", F.coalesce("component", "item").alias("known")), "crowded-sets")
        done, end, more = config.trees, 2 * config.trees, []
        while done < end:
            likely, _, depth = grow(members, done, end)
            more.append(likely)
            done, end = end, max(end, similar_sets.trees_needed(config.percent, depth, config.signature, config.missed))
        found = similar_sets.components(links.unionByName(compare(functools.reduce(DataFrame.unionByName, more).distinct())))

    named = summary.drop("signature").join(classes.select("set_key", "item"), "set_key", "left").join(found, "item", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", F.when(F.col("doc_id").isNotNull(), F.col("item")), "doc_id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, at a similarity of 85 percent."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), NearDuplicateConfig(percent=85))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
