"""The monthly ledger over many rules and an account with very many source ids."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from finledger.operators.dashboard import dashboard_overview
from finledger.plans.ledger import account_months

LINE = (
    "line_id long, account_name string, account_type string, parent_account string, period_start string, period_end string, "
    "amount double, currency string, source_system string, source_account_id string, source_record_id string, extracted_at timestamp_ntz"
)
RULE = "rule_id int, priority int, category string, keyword string"


def lines(spark, count: int):
    """One account in twelve months, with an id of its own in the source for every line."""
    rows = [
        (i, "Rent", "expense", None, f"2024-{i % 12 + 1:02}-01", f"2024-{i % 12 + 1:02}-28", 1.0, "USD", "feed", f"a{i}", None, dt.datetime(2025, 1, 1))
        for i in range(count)
    ]
    return spark.createDataFrame(rows, LINE)


def test_a_hot_account_shrinks_to_its_months(spark):
    rules = spark.createDataFrame([(1, 1, "Facilities & Operations", "rent")], RULE)
    months = account_months(lines(spark, 6000), rules)
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "source_account_id" not in plan.split("Exchange")[1]
    rows = months.collect()
    assert len(rows) == 12 and all(r.lines == 500 and r.account_category == "Facilities & Operations" for r in rows)


def test_more_than_five_thousand_rules(spark):
    rules = [(i, i, "Other Expenses", f"keyword {i}") for i in range(5001)] + [(6000, 6000, "Facilities & Operations", "rent")]
    months = account_months(lines(spark, 12), spark.createDataFrame(rules, RULE))
    assert {r.account_category for r in months.collect()} == {"Facilities & Operations"}


def test_overview_rows_have_all_keys(spark):
    rules = spark.createDataFrame([(1, 1, "Facilities & Operations", "rent")], RULE)
    months = account_months(lines(spark, 24), rules)
    trends = dashboard_overview(months).where(F.col("dataset") == "trends").collect()
    keys = {frozenset(json.loads(r.payload)) for r in trends}
    assert len(keys) == 1 and {"prev_month_total", "mom_change", "mom_change_percent"} <= keys.pop()
