"""Contracts attached from plan-detail responses."""

import datetime as dt

from gridlens.operators.retail import attach_plan_details


def test_latest_successful_detail_response_wins(spark):
    first, later = dt.datetime(2025, 7, 1, 8), dt.datetime(2025, 7, 1, 9)
    body = lambda name: '{"data":{"electricityContract":{"pricingModel":"%s"}}}' % name
    responses = spark.createDataFrame([
        (1, "b", "P1", 200, first, body("old")), (2, "b", "P1", 200, later, body("new")), (3, "b", "P1", 503, later, body("failed")),
        (4, "b", "P2", 404, first, "{}"), (5, "b", "P3", 200, first, "{}"), (6, "other", "P4", 200, first, body("x")),
        (7, "b", "P5", 200, first, body("low")), (8, "b", "P5", 200, first, body("high")), (9, "b", None, 200, first, None),
    ], "response_id long, brand string, plan_id string, status long, fetched_at timestamp_ntz, body string")
    outlines = spark.createDataFrame([("b", f"P{i}") for i in range(1, 6)], "brand string, plan_id string")
    got = {r.plan_id: r.electricity_contract for r in attach_plan_details(outlines, responses).collect()}
    assert got == {"P1": '{"pricingModel":"new"}', "P5": '{"pricingModel":"high"}'}
