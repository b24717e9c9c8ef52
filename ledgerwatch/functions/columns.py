"""Reusable column expressions: 0/1 flags, safe ratios, calendar helpers and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.config import STEP_EPOCH_SECONDS, STEP_ORIGIN_DATE


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den as double; a zero denominator gives ``zero`` (NULL if None)."""
    value = num.cast("double") / den.cast("double")
    fallback = F.lit(zero).cast("double")
    return F.when(den != 0, value).otherwise(fallback)


def pct(num: Column, den: Column, places: int | None = None) -> Column:
    """100 * num / den, 0 on a zero denominator, optionally rounded half up."""
    value = ratio(num * F.lit(100.0), den)
    return F.round(value, places) if places is not None else value


def step_date(step: Column) -> Column:
    """Calendar date of an hour number counted from 2020-01-01 00:00."""
    return F.date_add(F.lit(STEP_ORIGIN_DATE).cast("date"), F.floor(step / F.lit(24)).cast("int"))


def step_timestamp(step: Column) -> Column:
    """Instant of an hour number counted from 2020-01-01 00:00 UTC (independent of session zone)."""
    return F.timestamp_seconds(F.lit(STEP_EPOCH_SECONDS).cast("long") + step.cast("long") * F.lit(3600))


def hour_of_day(step: Column) -> Column:
    return F.pmod(step, F.lit(24)).cast("int")


def week_monday(day: Column) -> Column:
    """Monday of the week (Monday to Sunday) holding ``day``."""
    return F.date_trunc("week", day.cast("timestamp")).cast("date")


def sender_key(name: Column, unique: Column) -> Column:
    """Window key for a sender: NULL senders each get a key of their own so they never form one huge group."""
    return F.coalesce(name, F.concat(F.lit("\u0000"), unique.cast("string")))


def banded(value: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose upper bound (exclusive) exceeds ``value``."""
    expr = None
    for upper, label in bands:
        expr = (F.when(value < upper, F.lit(label)) if expr is None
                else expr.when(value < upper, F.lit(label)))
    return expr.otherwise(F.lit(otherwise))


def level_at_least(value: Column, levels: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose lower bound (inclusive) ``value`` reaches; levels go from highest down."""
    expr = None
    for lower, label in levels:
        expr = (F.when(value >= lower, F.lit(label)) if expr is None
                else expr.when(value >= lower, F.lit(label)))
    return expr.otherwise(F.lit(otherwise))


def risk_level_from_score10(score: Column) -> Column:
    """Explanation level of a 0-10 risk score: CRITICAL >= 7.5, HIGH >= 5, MEDIUM >= 2.5, else LOW."""
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(
        level_at_least(score, [(7.5, "CRITICAL"), (5.0, "HIGH"), (2.5, "MEDIUM")], "LOW"))


def str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def empty_str_array() -> Column:
    return F.array().cast("array<string>")
