"""Report semantics on small hand-built ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from finledger.operators import analyses, dashboard, views, warehouse
from finledger.plans.ledger import account_months, ledger_accounts

RULES = [(1, 1, "Payroll & Compensation", "payroll"), (2, 6, "Facilities & Operations", "rent")]
LINE_SCHEMA = (
    "line_id bigint, account_name string, account_type string, parent_account string, period_start string, "
    "period_end string, amount double, currency string, source_system string, source_account_id string, "
    "source_record_id string"
)


def _months(spark, lines):
    rules = spark.createDataFrame(RULES, "rule_id int, priority int, category string, keyword string")
    return account_months(spark.createDataFrame(lines, LINE_SCHEMA), rules), rules


def _line(i, name, atype, start, amount, parent=None, source="quickbooks"):
    end = (dt.date.fromisoformat(start[:10]).replace(day=28)).isoformat()
    return (i, name, atype, parent, start, end, amount, "USD", source, None, None)


def test_column_report_example_profit(spark):
    # The lines of the column-report fixture after flattening: five load, one has no dates.
    lines = [
        _line(1, "Widgets", "revenue", "2024-01-01", 1000.0),
        _line(2, "Widgets", "revenue", "2024-02-01", 1500.0),
        (3, "Widgets", "revenue", None, None, None, 2500.0, "USD", "quickbooks", None, None),
        _line(4, "Payroll", "expense", "2024-01-01", 300.0),
        _line(5, "Bonus", "expense", "2024-02-01", -20.0, parent="Payroll"),
        _line(6, "Suspense", "other", "2024-01-01", 7.0),
    ]
    months, _ = _months(spark, lines)
    pl = views.profit_loss(months).collect()
    assert len(pl) == 1
    r = pl[0]
    assert (r.revenue, r.cogs, r.expenses, r.net_profit, r.profit_margin_percent) == (
        Decimal("2500.00"), Decimal("0.00"), Decimal("280.00"), Decimal("2220.00"), Decimal("88.80"))
    signed = analyses.signed_profit(months, "2024-Q1").first()
    assert signed.profit == Decimal("2213.00")


def test_lag_skips_missing_months(spark):
    months, _ = _months(spark, [_line(1, "Sales", "revenue", "2024-01-01", 100.0),
                                _line(2, "Sales", "revenue", "2024-03-01", 150.0)])
    rows = {r.month: r for r in views.trend_analysis(months).collect()}
    assert rows[1].prev_month_total is None
    assert rows[3].prev_month_total == Decimal("100.00") and rows[3].mom_change_percent == Decimal("50.00")


def test_year_over_year_needs_the_year_before(spark):
    months, _ = _months(spark, [_line(1, "Rent", "expense", "2021-05-01", 10.0),
                                _line(2, "Payroll", "expense", "2022-05-01", 20.0),
                                _line(3, "Payroll", "expense", "2024-05-01", 50.0)])
    rows = {(r.account_category, r.current_year): r for r in views.yoy_growth(months).collect()}
    assert (r := rows[("Payroll & Compensation", 2024)]).previous_amount is None
    assert r.absolute_growth == Decimal("50.00") and r.growth_percent is None
    assert ("Facilities & Operations", 2021) not in rows


def test_expense_share_orders_by_largest_quarter(spark):
    months, _ = _months(spark, [_line(1, "Payroll", "expense", "2024-01-01", 60.0),
                                _line(2, "Payroll", "expense", "2024-04-01", 60.0),
                                _line(3, "Rent", "expense", "2024-01-01", 100.0)])
    got = [(r.rank, r.account_category, r.share) for r in dashboard.expense_category_share(months).collect()]
    assert got == [(1, "Facilities & Operations", 45), (2, "Payroll & Compensation", 55)]


def test_first_line_wins_and_upsert_keeps_keys(spark):
    lines = [_line(2, "Rent", "expense", "2024-01-01", 10.0, parent="B"),
             _line(1, "RENT", "expense", "2024-02-01", 10.0, parent="A")]
    rules = spark.createDataFrame(RULES, "rule_id int, priority int, category string, keyword string")
    first = ledger_accounts(spark.createDataFrame(lines, LINE_SCHEMA), rules)
    (acc,) = first.collect()
    assert (acc.account_name, acc.parent_account) == ("RENT", "A")
    empty = spark.createDataFrame([], "account_key bigint, account_id string, account_name string, "
                                  "account_type string, account_category string, parent_account_name string, "
                                  "is_parent boolean, source_system string, source_account_id string")
    dim1 = warehouse.upsert_accounts(empty, first).cache()
    later = first.withColumn("parent_account", F.lit("C")).withColumn("source_system", F.lit("elsewhere"))
    dim2 = warehouse.upsert_accounts(dim1, later).collect()
    (row,) = dim2
    (old,) = dim1.collect()
    assert row.account_key == old.account_key == 1
    assert row.parent_account_name == "C" and row.source_system == "quickbooks"


def test_default_calendar(spark):
    cal = warehouse.build_calendar(spark)
    assert cal.count() == 2557
    first = cal.orderBy("date").first()
    assert (first.date_key, first.year_quarter, first.year_month, first.month_name) == (
        20200101, "2020-Q1", "2020-01", "January")
    wider = warehouse.build_calendar(spark, "2019-12-30", "2020-01-02", cal)
    assert wider.count() == 2559


def test_distributed_row_number_equals_a_window(spark):
    from pyspark.sql import Window

    from finledger.operators.ranking import row_number_within

    # Made-up rows: 3 groups of very different sizes, many ties in the value.
    rows = [(g, i % 7, f"n{i:04d}") for g, size in (("a", 500), ("b", 3), ("c", 1200)) for i in range(size)]
    df = spark.createDataFrame(rows, "g string, v int, n string").repartition(13)
    order = [F.col("v").desc(), F.col("n").asc()]
    got = {(r.g, r.n): r.rk for r in row_number_within(df, ["g"], order, "rk").collect()}
    want = {
        (r.g, r.n): r.rk
        for r in df.withColumn("rk", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    }
    assert got == want


def test_dashboard_overview_payloads(spark, data_root):
    import json

    from finledger.plans import ledger_reports as lr

    folder = f"{data_root}/sf0.01"
    rows = lr.dashboard_overview(spark, folder).collect()
    by_set = {}
    for r in rows:
        by_set.setdefault(r.dataset, []).append(json.loads(r.payload))
    latest = lr.ledger_stats(spark, folder).first().latest_year
    pl = lr.profit_loss_report(spark, folder, year=latest).collect()
    assert sorted(p["year_quarter"] for p in by_set["profit_loss"]) == sorted(r.year_quarter for r in pl)
    trends = lr.trend_report(spark, folder, year=latest, account_type="").collect()
    assert len(by_set["trends"]) == len(trends)
    top = lr.top_accounts_report(spark, folder, account_type="expense", limit=5).collect()
    assert sorted((p["year"], p["account_name"]) for p in by_set["top_expenses"]) == sorted(
        (r.year, r.account_name) for r in top)
    assert set(by_set["profit_loss"][0]) == set(pl[0].asDict())


def test_integrity_rules_each_fire(spark):
    # Made-up star: every row below breaks exactly the rule named in its comment.
    accounts = spark.createDataFrame(
        [
            (1, "a1", "Rent", "expense", "Facilities & Operations", None, False, "quickbooks", None),
            (2, "a1", "Rent", "expense", "Facilities & Operations", None, False, "quickbooks", None),  # unique id
            (2, "a3", None, "expense", None, None, False, "quickbooks", None),  # unique key, not-null name
            (4, "a4", "x" * 501, "expense", None, "p" * 501, False, "quickbooks", None),  # two lengths
        ],
        "account_key bigint, account_id string, account_name string, account_type string, "
        "account_category string, parent_account_name string, is_parent boolean, source_system string, "
        "source_account_id string",
    )
    sources = spark.createDataFrame(
        [(1, "quickbooks", None), (2, "quickbooks", None)], "source_key int, source_name string, source_description string"
    )
    facts = spark.createDataFrame(
        [
            (10, 1, 1, Decimal("1.00"), "USD", None),
            (11, 9, 1, Decimal("1.00"), "USD", None),  # account fk
            (12, 1, 7, Decimal("1.00"), "USD", None),  # source fk
            (13, 1, 1, None, "EURO-DOLLARS", "r" * 256),  # not-null amount, two lengths
        ],
        "fact_key bigint, account_key bigint, source_key int, amount decimal(20,2), currency string, "
        "source_record_id string",
    )
    got = {tuple(r) for r in warehouse.check_integrity(facts, accounts, sources).collect()}
    assert got == {
        ("fact_financials", "account_key", "fk", "9"),
        ("fact_financials", "source_key", "fk", "7"),
        ("fact_financials", "amount", "not_null", "13"),
        ("fact_financials", "currency", "length", "13"),
        ("fact_financials", "source_record_id", "length", "13"),
        ("dim_account", "account_id", "unique", "a1"),
        ("dim_account", "account_key", "unique", "2"),
        ("dim_account", "account_name", "not_null", "a3"),
        ("dim_account", "account_name", "length", "a4"),
        ("dim_account", "parent_account_name", "length", "a4"),
        ("dim_source", "source_name", "unique", "quickbooks"),
    }
