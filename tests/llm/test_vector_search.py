import math
import random

from pyspark.sql import functions as F

from ledgerwatch.llm import vector_search


def _expected(rows, k, divisor):
    """All inner products, in Python's integers."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    answer = []
    for place, (q, a) in enumerate(usable):
        if q % divisor == 0:
            scores = [(-max(min(sum(x * y for x, y in zip(a, b, strict=False)), 2**63 - 1), -2**63), i) for other, (i, b) in enumerate(usable) if other != place]
            answer += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(answer)


def _found(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


def _check(spark, rows, k=10, divisor=10, **options):
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    found = _found(vector_search.nearest_vectors(vectors, F.col("vec_id") % divisor == 0, k, **options))
    assert found == _expected(rows, k, divisor)
    return found


def test_search_equals_all_inner_products(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 64)
    clustered = [[rng.gauss(0, 1) * (2 if d < 16 else 0.1) for d in range(40)] for _ in range(600)]
    _check(spark, list(enumerate(clustered)))


def test_ties_copies_and_unusable_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randrange(-2, 3)) for _ in range(20)]) for i in range(200)]
    rows += [(i, [1.0] * 20) for i in range(200, 260)]
    rows += [(300, None), (310, [None] * 20), (320, [math.nan] * 20), (330, [math.inf, 1.0]), (340, []), (350, [2.0, 3.0]), (None, [9.0] * 20), (10, rows[10][1])]
    _check(spark, rows)


def test_scores_beyond_exact_doubles_stay_exact(spark):
    rng = random.Random(5)
    _check(spark, [(i, [rng.uniform(-1, 1) * 10.0**rng.randrange(9) for _ in range(18)]) for i in range(120)] + [(120, [1e30] * 18), (130, [-1e200] * 18)])


def test_queries_in_several_passes_and_fewer_candidates_than_asked_for(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(8)]
    _check(spark, rows, divisor=2, pass_bytes=50)


def test_no_vectors_and_no_queries(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert _found(vector_search.nearest_vectors(none, F.col("vec_id") % 10 == 0)) == []
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert _found(vector_search.nearest_vectors(one, F.col("vec_id") % 10 == 0)) == []
