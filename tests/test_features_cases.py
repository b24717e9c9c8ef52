"""Feature windows, sampling and splitting on small frames built here."""

from helpers import payment, payments_df
from ledgerwatch.operators import features


def test_rolling_and_prior_history_windows(spark):
    # One sender at steps 0, 24 and 25, in arrival order.
    rows = [payment(1, step=0, amount=10.0, orig="A"), payment(2, step=24, amount=20.0, orig="A"),
            payment(3, step=25, amount=30.0, orig="A")]
    df = payments_df(spark, rows)
    roll = {r["txn_id"]: r["cnt_24h"] for r in features.rolling_features(df).collect()}
    assert roll == {1: 1, 2: 2, 3: 2}
    hist = {r["txn_id"]: r["hist_count"] for r in features.prior_history_features(df).collect()}
    assert hist == {1: 0, 2: 1, 3: 1}


def test_prior_history_counts_late_arrivals_and_caps_at_1000(spark):
    # A later step that arrived earlier is kept; only the latest 1,000 arrivals are looked at.
    rows = [payment(i, step=5, amount=1.0, orig="A") for i in range(1, 1003)]
    rows.append(payment(2000, step=3, amount=7.0, orig="A"))
    out = {r["txn_id"]: r for r in features.prior_history_features(payments_df(spark, rows)).collect()}
    assert out[1]["hist_count"] == 0 and out[2]["hist_count"] == 1
    assert out[1002]["hist_count"] == 1000
    assert out[2000]["hist_count"] == 1000 and out[2000]["hist_max"] == 1.0


def test_balanced_sample_and_split_sizes(spark, sf001):
    from ledgerwatch.sources.tables import read_payments

    p = read_payments(spark, sf001)
    counts = {r["isFraud"]: r["count"] for r in p.where("isFraud IS NOT NULL").groupBy("isFraud").count().collect()}
    s = features.balanced_sample(p, n_fraud=50, n_normal=70)
    got = {r["isFraud"]: r["count"] for r in s.groupBy("isFraud").count().collect()}
    assert got == {1: min(50, counts[1]), 0: min(70, counts[0])}
    assert s.select("txn_id").distinct().count() == s.count()
    assert sorted(r.txn_id for r in s.collect()) == sorted(r.txn_id for r in features.balanced_sample(p, 50, 70).collect())
    split = features.stratified_split(p)
    per = {(r["isFraud"], r["split"]): r["count"] for r in split.groupBy("isFraud", "split").count().collect()}
    for cls, n in counts.items():
        assert abs(per.get((cls, "test"), 0) - round(n * 0.2)) <= 1
    assert split.count() == sum(counts.values())


def test_batch_features_rejects_unknown_names(spark):
    import pytest

    df = payments_df(spark, [payment(1)])
    with pytest.raises(ValueError):
        features.batch_features(df, names=["amount", "no_such_feature"])
    assert features.batch_features(df, names=["amount", "hist_count"]).columns == ["txn_id", "amount", "hist_count"]


def test_type_count_pivot_keeps_senders_with_other_types(spark):
    rows = [payment(1, type_="cash_out", orig="A"), payment(2, type_="PAYMENT", orig="B"), payment(3, type_=None, orig="B")]
    out = {r["nameOrig"]: r for r in features.type_count_pivot(payments_df(spark, rows)).collect()}
    assert out["A"]["type_count_CASH_OUT"] == 0 and out["B"]["type_count_PAYMENT"] == 1


def test_distinct_receivers_over_168_steps_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    # Receivers return after gaps of exactly 168, 169 and 170 steps, repeat within one step,
    # and some payments have no receiver; a second sender shares the receivers.
    plan = [("A", 0, "R1"), ("A", 168, "R1"), ("A", 337, "R1"), ("A", 507, "R1"), ("A", 0, "R2"),
            ("A", 0, "R2"), ("A", 5, None), ("A", 169, "R3"), ("A", 400, None), ("B", 3, "R1"), ("B", 3, None)]
    plan += [(rnd.choice("AB"), rnd.randint(0, 600), rnd.choice(["R1", "R2", "R3", "R4", "R5", None]))
             for _ in range(200)]
    rows = [payment(i + 1, step=s, orig=o, dest=d) for i, (o, s, d) in enumerate(plan)]
    got = {r["txn_id"]: r["dest_168h"] for r in features.rolling_features(payments_df(spark, rows)).collect()}
    for i, (o, s, _) in enumerate(plan):
        want = len({d for (o2, s2, d) in plan if o2 == o and s - 168 <= s2 <= s and d is not None})
        assert got[i + 1] == want, (o, s)


def test_equal_large_amounts_have_no_spread(spark):
    rows = [payment(i, step=i % 24, amount=8_765_432.17) for i in range(25)]
    rows += [payment(100 + i, step=i, amount=9e9 + i, orig="C2") for i in range(3)]
    found = {r["txn_id"]: r["std_24h"] for r in features.rolling_features(payments_df(spark, rows)).collect()}
    assert {found[i] for i in range(25)} <= {0.0, None} and found[23] == 0.0
    assert abs(found[102] - 1.0) < 1e-4


def test_every_string_column_gets_an_index_and_new_values_the_next_one(spark):
    train = payments_df(spark, [payment(1, type_="PAYMENT", orig="C9"), payment(2, type_="DEBIT", orig="C10"), payment(3, type_=None, orig="C10")])
    rows = payments_df(spark, [payment(4, type_="PAYMENT", orig="C10"), payment(5, type_="OTHER", orig=None), payment(6, type_=None, orig="C9")])
    found = features.label_encode(rows.select("txn_id", "type", "nameOrig"), train, ["type", "nameOrig"])
    assert {tuple(r) for r in found.collect()} == {(4, "PAYMENT", "C10", 1, 0), (5, "OTHER", None, 2, 2), (6, None, "C9", 2, 1)}
