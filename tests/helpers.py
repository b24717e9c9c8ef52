"""Small payment frames built by the tests; every value here is made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.sources.tables import PAYMENTS_SCHEMA

BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def payment(txn_id, step=0, type_="PAYMENT", amount=100.0, orig="C1", old_o=1000.0, new_o=900.0, dest="M1",
            old_d=0.0, new_d=100.0, fraud=0, flagged=0):
    event = BASE + dt.timedelta(hours=step) if step is not None else None
    return (txn_id, step, type_, amount, orig, old_o, new_o, dest, old_d, new_d, fraud, flagged, event,
            BASE + dt.timedelta(hours=step or 0, minutes=1))


def payments_df(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)
