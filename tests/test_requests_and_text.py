"""Payload validation, review-reply parsing, explanations and masking on hand-built inputs."""

import hashlib

from ledgerwatch.operators import  requests

# Request bodies below are made up for the test.
BODIES = [
    (1, "api", '{"step": 3, "type": "TRANSFER", "amount": 120.5, "nameOrig": "C1", "oldbalanceOrg": 500, '
               '"newbalanceOrig": 379.5, "nameDest": "C2", "oldbalanceDest": 0, "newbalanceDest": 120.5}'),
    (2, "api", '{"step": "3", "type": "TRANSFER", "amount": "12,50", "nameOrig": "C1", "oldbalanceOrg": 500, '
               '"newbalanceOrig": 1, "nameDest": "C2", "oldbalanceDest": 0}'),
    (3, "web", '{"sourceAccount": "C1", "destinationAccount": "M1", "amount": 25, "type": "PAYMENT"}'),
    (4, "web", '{"sourceAccount": "C1", "destinationAccount": "M1", "amount": -5, "type": "PAYMENT", "currency": "NOK"}'),
    (5, "web", '{"sourceAccount": "C1", "destinat'),
    (6, "api", None),
    (7, "web", '{"sourceAccount": "C\\u00e6", "destinationAccount": "M1", "amount": 9000, "type": "CASH_OUT", "currency": "NOK"}'),
]


def test_validate_payloads_reasons(spark):
    df = spark.createDataFrame([(i, None, c, None, b) for i, c, b in BODIES],
                               "request_id long, received_at timestamp, channel string, workflow_id long, body string")
    out = {r["request_id"]: r for r in requests.validate_payloads(df).collect()}
    assert out[1]["valid"] == 1 and out[1]["source_account"] == "C1" and out[1]["step"] == 3 and out[1]["currency"] is None
    assert out[2]["reasons"] == ["bad:step", "bad:amount", "missing:newbalanceDest"]
    assert out[3]["valid"] == 1 and out[3]["currency"] == "USD" and out[3]["step"] is None
    assert out[4]["reasons"] == ["bad:amount"]
    assert out[5]["reasons"] == ["invalid_json"] and out[6]["reasons"] == ["invalid_json"]
    assert out[7]["source_account"] == "Cæ" and out[7]["currency"] == "NOK"
