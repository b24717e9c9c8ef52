"""Payment intake: JSON validation, amount triage, the review screen and workflow roll-ups.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON value's
own type, so a number sent as text is told apart from a number without a
per-row Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.scoring import amount_triage_columns

API_NUMBERS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
API_STRINGS = ("type", "nameOrig", "nameDest")
WEB_STRINGS = ("sourceAccount", "destinationAccount", "type")
INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(field: str) -> Column:
    """JSON type of ``field`` in the parsed body; NULL when the key is absent."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _check(field: str, ok: Column) -> Column:
    kind = _kind(field)
    return F.when(kind.isNull(), F.lit(f"missing:{field}")).when(~ok, F.lit(f"bad:{field}"))


def _get(field: str, typ: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{field}', '{typ}')")


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Valid typed payments and rejected requests with their reasons, one row per request."""
    parsed = requests.withColumn("_v", F.expr("try_parse_json(body)"))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    api_checks = [_check("step", _kind("step").isin(*INTEGRAL))]
    api_checks += [_check(f, _is_number(_kind(f))) for f in API_NUMBERS]
    api_checks += [_check(f, _kind(f) == "STRING") for f in API_STRINGS]
    web_checks = [_check(f, _kind(f) == "STRING") for f in WEB_STRINGS]
    web_checks.append(_check("amount", _is_number(_kind("amount")) & F.coalesce(_get("amount", "double") > 0, F.lit(False))))
    reasons = (F.when(~is_object, F.array(F.lit("invalid_json")))
               .when(F.col("channel") == "api", F.array_compact(F.array(*api_checks)))
               .when(F.col("channel") == "web", F.array_compact(F.array(*web_checks)))
               .otherwise(F.array(F.lit("bad:channel"))))
    out = parsed.withColumn("reasons", reasons.cast("array<string>"))
    valid = F.size("reasons") == 0
    api = F.col("channel") == "api"

    def typed(api_expr, web_expr):
        return F.when(valid, F.when(api, api_expr).otherwise(web_expr))

    return out.select(
        "request_id", F.when(valid, 1).otherwise(0).cast("int").alias("valid"), "reasons",
        typed(_get("nameOrig", "string"), _get("sourceAccount", "string")).alias("source_account"),
        typed(_get("nameDest", "string"), _get("destinationAccount", "string")).alias("destination_account"),
        typed(_get("type", "string"), _get("type", "string")).alias("type"),
        typed(_get("amount", "double"), _get("amount", "double")).alias("amount"),
        typed(F.lit(None).cast("string"),
              F.coalesce(F.expr("try_variant_get(_v, '$.currency', 'string')"), F.lit("USD"))).alias("currency"),
        typed(_get("step", "int"), F.lit(None).cast("int")).alias("step"),
        F.when(valid & api, _get("oldbalanceOrg", "double")).alias("oldbalanceOrg"),
        "channel", "workflow_id", "received_at", "body")


VALIDATED_COLUMNS = ("request_id", "valid", "reasons", "source_account", "destination_account", "type", "amount",
                     "currency", "step")


def amount_triage(validated: DataFrame) -> DataFrame:
    ok = validated.where(F.col("valid") == 1)
    score, level, anomalies, status = amount_triage_columns(F.col("amount"))
    return ok.select("request_id", "workflow_id", "received_at", "amount", score.alias("risk_score"),
                     level.alias("risk_level"), anomalies.alias("anomalies"), status.alias("status"))


def latest_records(triaged: DataFrame, limit: int = 50, status: str | None = None) -> DataFrame:
    rows = triaged if status is None else triaged.where(F.col("status") == status)
    return rows.orderBy(F.col("received_at").desc(), F.col("request_id").desc()).limit(limit) \
        .select("request_id", "received_at", "workflow_id", "amount", "risk_level", "status")


def latest_workflows(runs: DataFrame, limit: int = 20) -> DataFrame:
    return runs.orderBy(F.col("started_at").desc(), F.col("workflow_id").desc()).limit(limit)


def workflow_summary(runs: DataFrame, triaged: DataFrame) -> DataFrame:
    per = triaged.where(F.col("workflow_id").isNotNull()).groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("status") == "FLAGGED").alias("flagged_transactions"),
        F.count_if(F.col("risk_level").isin("HIGH", "CRITICAL")).alias("high_risk_transactions"))
    j = runs.select("workflow_id", "name", "status").join(per, "workflow_id", "left")
    return j.select("workflow_id", "name", "status",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("total_transactions", "flagged_transactions", "high_risk_transactions")])


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Quarantine rows: rejected requests with their reasons and raw body."""
    return validated.where(F.col("valid") == 0).select("request_id", "channel", "received_at", "reasons", "body")
