"""The demand plan and what surrounds it, against reference SQL and small cases."""

from __future__ import annotations

import pytest
from support import DATA_DIRS, SF_MAIN, assert_matches_sql

from sparkfeeds import jobs
from sparkfeeds.plans import demand_plan, remap

CASES = [
    ("forecast_month_recovery", demand_plan.FORECAST_MONTH_RECOVERY_SQL),
    ("demand_plan_build", demand_plan.DEMAND_PLAN_SQL),
    ("phase_out_exposure", demand_plan.PHASE_OUT_EXPOSURE_SQL),
    ("demand_overrun_alerts", demand_plan.DEMAND_OVERRUN_ALERTS_SQL),
    ("remap_rule_candidates", remap.REMAP_RULE_CANDIDATES_SQL),
]


@pytest.mark.parametrize("data_dir", DATA_DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, data_dir):
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def test_plan_and_exceptions_cover_every_line(spark):
    jobs.demand_plan_build(spark, SF_MAIN, env="plan")
    reasons = {r.reason for r in spark.table("planning_plan.demand_plan_exceptions").select("reason").collect()}
    assert None not in reasons and "no quantity" in reasons
    plan = spark.table("planning_plan.demand_plan")
    assert plan.where("plan_quantity < forecast_quantity OR plan_quantity < order_quantity").isEmpty()


def _late_feed(spark):
    """Weekly exports of July and August 2025, made up for the test.

    Customer A's orders for July leave the book in time; B's order for July is still there in August.
    """
    rows = []
    for file, customers in [("20250707", "AB"), ("20250728", "B"), ("20250804", "B")]:
        rows += [(f"orders_{file}.csv", i, "2025-07", "p", "1", "DE", "ea", "ea", c, "5") for i, c in enumerate(customers)]
    rows.append(("orders_20250804.csv", 9, "2025-08", "p", "1", "DE", "ea", "ea", "A", "7"))
    columns = (
        "source_file string, line_no bigint, line_schedule_ship_date string, product_name string, product_number string, "
        "ship_to_location_country string, sales_uom_code string, standard_uom_code string, customer_name string, "
        "ordered_quantity_sales_uom string"
    )
    return spark.createDataFrame(rows, columns)


def test_late_risk_beats_the_constant_share_on_held_out_months(spark):
    jobs.late_shipment_risk(spark, SF_MAIN, env="risk")
    error = spark.table("planning_risk.late_risk_error").first()
    assert error.cases > 1000 and error.model_error < error.constant_error
