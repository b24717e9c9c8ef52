"""Exact search for the vectors with the largest inner products, dimension block by dimension block.

Vectors are scaled to whole numbers and stored in blocks of vertical slices: one array per group of dimensions, holding that
group for every vector of the block. A search adds up scores slice by slice. After each slice, the lengths of what is left of
the query and of a candidate bound how far the score can still move (Cauchy-Schwarz), so candidates that can no longer reach
the k best are dropped, and the later slices are read for the survivors only. The k best found in earlier blocks of a task
keep the bar high for the next ones. Nothing is approximate: a candidate leaves only when the bound rules it out.

Queries are broadcast in passes of bounded size; candidates never leave their task, which returns k rows a query.

Edge cases: vectors that are NULL or hold a NULL, NaN or infinite component, and rows without an id, take no part. Shorter
vectors count as filled up with zeros, so an empty one scores 0. Equal scores are ordered by id. Rows with equal ids or equal
vectors are rows of their own, and only the query's own row is left out of its answer. Scores beyond the range of a long end
there. No vectors or no queries give no rows. Other columns are not read.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import read_table, written

#: Components are multiplied by this before the fraction is cut off.
SCALE = 1024
SLICE_DIMENSIONS = 16
BLOCK_VECTORS = 8192
#: Queries searched together; their scores against one block are held at once.
QUERY_BATCH = 128
#: Bytes of query components that one pass broadcasts.
PASS_BYTES = 32_000_000
#: Share of pairs still open below which pairs are followed one by one instead of as a matrix.
SPARSE = 1 / 16

_LONG = np.iinfo(np.int64)
_BLOCK_SCHEMA = "block long, ids binary, queries binary, kind string, slices array<binary>"


def _whole_numbers(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled components with one row per usable vector, and which vectors are usable."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0), dtype=np.int64)
    flat = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(np.nan), dtype=np.float64)
    owner = np.repeat(np.arange(len(vectors)), sizes)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(flat * SCALE)
    usable = np.asarray(vectors.is_valid()).copy()
    usable[owner[~np.isfinite(scaled)]] = False
    full = np.zeros((len(vectors), int(sizes.max(initial=0))))
    full[owner, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = scaled
    return full[usable], usable


def _block(number: int, ids: np.ndarray, chosen: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    largest = np.abs(vectors).max(initial=0)
    kind = "i2" if largest < 2**15 else "i4" if largest < 2**31 else "f8"
    slices = [np.ascontiguousarray(vectors[:, d:d + SLICE_DIMENSIONS].T, dtype=kind).tobytes() for d in range(0, vectors.shape[1], SLICE_DIMENSIONS)]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([ids.tobytes()], pa.binary()), pa.array([np.flatnonzero(chosen).tobytes()], pa.binary()),
                                       pa.array([kind]), pa.array([slices], pa.list_(pa.binary()))], names=["block", "ids", "queries", "kind", "slices"])


def vertical_blocks(vectors: DataFrame, vec_id: str, vector: str, is_query: Column) -> DataFrame:
    """The usable vectors in blocks of vertical slices, with the places of those that are queries."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .where("id IS NOT NULL AND vector IS NOT NULL")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                numbers, usable = _whole_numbers(part.column(1))
                yield _block(number, np.asarray(part.column(0))[usable], np.asarray(part.column(2).to_numpy(zero_copy_only=False), bool)[usable], numbers)
                number += 1

    return rows.mapInArrow(build, _BLOCK_SCHEMA)


def _slices(row: dict) -> list[np.ndarray]:
    """The slices of a block, each with one row per dimension."""
    n = len(row["ids"]) // 8
    return [np.frombuffer(s, row["kind"]).reshape(-1, n).astype(np.float64) for s in row["slices"]] if n else []


def _pick_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            places = np.frombuffer(row["queries"], np.int64)
            if len(places):
                ids, parts = np.frombuffer(row["ids"], np.int64)[places], _slices(row)
                whole = np.concatenate(parts)[:, places].T if parts else np.zeros((len(places), 0))
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(places), pa.int64()), pa.array(places), pa.array(ids),
                                                  pa.array([v.tobytes() for v in whole], pa.binary())], names=["block", "place", "query_id", "vector"])


def _tails(parts: list[np.ndarray]) -> list[np.ndarray]:
    """Length of what is left of each vector after each of its slices."""
    squares = np.array([(p * p).sum(axis=0) for p in parts])
    return list(np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1][1:])) + [np.zeros(parts[0].shape[1])]


def _reach(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
    """How far scores can still move, a little widened against rounding."""
    return np.nan_to_num(query * candidate, nan=np.inf) * (1 + 1e-9) + 1e-3


def _best_in_block(queries: list[np.ndarray], own: np.ndarray, bar: np.ndarray, block: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, candidate, score) of one block that may be among the k best.

    ``own`` is each query's own place in the block, or -1, and ``bar`` the score it must reach.
    """
    query_tails, tails = _tails(queries), _tails(block)
    n = block[0].shape[1]
    kept = np.arange(n)
    scores = np.zeros((len(own), n))
    scores[own >= 0, own[own >= 0]] = -np.inf
    # Sums of whole numbers stay exact below 2 ** 53; the rare pairs that may pass it are added up one by one.
    largest = [np.max([np.abs(p).max(axis=0, initial=0) for p in side], axis=0) for side in (queries, block)]
    huge = ~(largest[0][:, None] * largest[1][None, :] * sum(map(len, block)) < 2**53) & (scores == 0)
    scores[huge] = -np.inf
    for step, part in enumerate(block):
        scores = scores + queries[step].T @ part[:, kept]
        reach = _reach(query_tails[step][:, None], tails[step][kept][None, :])
        if len(kept) > k:
            sure = np.partition(scores - reach, len(kept) - k, axis=1)[:, len(kept) - k]
            bar = np.maximum(bar, sure)
        open_pairs = (scores + reach >= bar[:, None]) & (scores > -np.inf)
        if open_pairs.mean() < SPARSE or step == len(block) - 1:
            break
        some = open_pairs.any(axis=0)
        kept, scores = kept[some], scores[:, some]
    query, place = np.nonzero(open_pairs)
    score, place = scores[query, place], kept[place]
    for later in range(step + 1, len(block)):
        score = score + (queries[later][:, query] * block[later][:, place]).sum(axis=0)
        near = score + _reach(query_tails[later][query], tails[later][place]) >= bar[query]
        query, place, score = query[near], place[near], score[near]
    more = np.nonzero(huge)
    exact = [sum(int(a) * int(b) for q, p in zip(queries, block, strict=True) for a, b in zip(q[:, i], p[:, j], strict=True)) for i, j in zip(*more, strict=True)]
    ends = np.array([min(max(s, _LONG.min), _LONG.max) for s in exact], np.int64)
    return np.append(query, more[0]), np.append(place, more[1]), np.append(score.astype(np.int64), ends)


def _search(batches: Iterator[pa.RecordBatch], queries: list[tuple], k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of this task for every query."""
    vectors = [np.frombuffer(q[3]) for q in queries]
    width = max(map(len, vectors))
    width += -width % SLICE_DIMENSIONS or (0 if width else SLICE_DIMENSIONS)
    matrix = np.zeros((width, len(queries)))
    for i, v in enumerate(vectors):
        matrix[:len(v), i] = v
    # Slices that hold most of the queries' mass come first, so that bounds close early.
    starts = sorted(range(0, width, SLICE_DIMENSIONS), key=lambda d: -float(np.abs(matrix[d:d + SLICE_DIMENSIONS]).sum()))
    blocks, places = np.array([q[0] for q in queries]), np.array([q[1] for q in queries])
    best = [(np.zeros(0, np.int64),) * 3 for _ in range(0, len(queries), QUERY_BATCH)]  # query, id, score
    np.seterr(over="ignore", invalid="ignore")  # infinite bounds are meant to be; they rule nothing out
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids = np.frombuffer(row["ids"], np.int64)
        if not len(ids):
            continue
        stored = dict(zip(range(0, width, SLICE_DIMENSIONS), _slices(row), strict=False))
        for number, first in enumerate(range(0, len(queries), QUERY_BATCH)):
            batch = slice(first, first + QUERY_BATCH)
            asked = matrix[:, batch]
            size = asked.shape[1]
            query, found, score = best[number]
            bar = np.full(size, -np.inf)
            full = np.bincount(query, minlength=size) >= k
            lowest = np.full(size, np.inf)
            np.minimum.at(lowest, query, score.astype(np.float64))
            # A float near the ends of a long may be rounded up, so the bar is set just below it.
            bar[full] = np.nextafter(lowest[full], -np.inf)
            parts = [stored.get(d, np.zeros((0, len(ids)))) for d in starts]
            slices = [asked[d:d + len(p)] for d, p in zip(starts, parts, strict=True)]
            own = np.where(blocks[batch] == row["block"], places[batch], -1)
            new = _best_in_block(slices, own, bar, parts, k)
            query, found, score = (np.concatenate([old, more]) for old, more in zip((query, found, score), (new[0], ids[new[1]], new[2]), strict=True))
            order = np.lexsort((found, ~score, query))  # ~score falls as score rises, over the whole range of a long
            query, found, score = query[order], found[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best[number] = tuple(a[rank < k] for a in (query, found, score))
    query_ids = np.array([q[2] for q in queries])
    for number, (query, found, score) in enumerate(best):
        at = query + number * QUERY_BATCH
        yield pa.RecordBatch.from_arrays([pa.array(blocks[at]), pa.array(places[at]), pa.array(query_ids[at]), pa.array(found), pa.array(score)],
                                         names=["block", "place", "query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
                    pass_bytes: int = PASS_BYTES) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the largest inner products.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    sc = vectors.sparkSession.sparkContext
    blocks = written(vertical_blocks(vectors, vec_id, vector, is_query), "vector-blocks")
    queries = written(blocks.where(F.length("queries") > 0).mapInArrow(_pick_queries, "block long, place long, query_id long, vector binary"), "vector-queries")
    total = queries.agg(F.sum(F.length("vector") + 24)).first()[0] or 0
    passes = 1 + int(total // pass_bytes)
    columns = "block long, place long, query_id long, vec_id long, score long"
    answers = []
    for number in range(passes):
        asked = [tuple(q) for q in queries.where(F.pmod(F.xxhash64("block", "place"), F.lit(passes)) == number).collect()]
        if asked:
            shared = sc.broadcast(asked)
            answers.append(written(blocks.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value, k), columns), "vector-answers"))
    if not answers:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    ranked = functools.reduce(DataFrame.unionByName, answers).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
