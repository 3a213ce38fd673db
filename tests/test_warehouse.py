"""Stored tables: published names, rules that rows break, and document figures held once."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finledger.operators.warehouse import build_calendar, check_tables, extended_calendar
from finledger.plans import catalog, figures, job_queries, jobs, ledger_reports
from finledger.plans.job_queries import new_warehouse


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_published_names_agree(spark, folder):
    found = {r.object_name: r for r in job_queries.publish_views(spark, folder).collect()}
    assert len(found) == 12
    totals = {found[n].total for n in ("fact_financials", "v_ai_financial_data", "v_monthly_summary", "v_trend_analysis")}
    assert len(totals) == 1 and totals != {None}
    for name in catalog.VIEWS:
        direct = getattr(ledger_reports, name.removeprefix("v_"))(spark, folder)
        assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, direct.select(spark.table(name).columns).collect()))


def test_publishing_runs_no_job(spark):
    wh_ = new_warehouse(spark)
    spark.sparkContext.setJobGroup("publish", "publish")
    catalog.publish_views(spark, wh_)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("publish")
    assert {r.row_count for r in catalog.control_totals(spark, ["fact_financials", "v_profit_loss", "dim_date"]).collect()} == {0}


def test_summary_of_the_warehouse_equals_that_of_the_feed(spark, folder):
    stored, direct = job_queries.monthly_summary_from_warehouse(spark, folder), ledger_reports.monthly_summary(spark, folder)
    assert stored.columns == direct.columns and sorted(map(str, stored.collect())) == sorted(map(str, direct.collect()))


def test_a_new_warehouse_breaks_no_rule_but_length(spark, folder):
    found = job_queries.check_warehouse(spark, folder).collect()
    assert len(found) == 23 and all(r.checked > 0 for r in found)
    assert {(r.column_name, r.rule) for r in found if r.violations} <= {("account_name", "length")}


def test_each_broken_rule_is_counted(spark):
    long = "x" * 600
    facts = [(1, 1, 20200101, 20200131, 1, Decimal(5), "USD", None), (1, 9, 20200101, 20990101, 9, None, None, long), (2, 1, None, 20200131, 1, Decimal(5), "y" * 11, "")]
    accounts = [(1, "a", "Rent", "expense", None, None, "s"), (2, "a", None, None, long, long, None), (2, "b", long, long, "c", "p", long)]
    facts = spark.createDataFrame(facts, "fact_key long, account_key long, period_start_key int, period_end_key int, source_key int, amount decimal(20,2), currency string, source_record_id string")
    accounts = spark.createDataFrame(accounts, "account_key long, account_id string, account_name string, account_type string, account_category string, parent_account_name string, source_system string")
    sources = spark.createDataFrame([(1, "s"), (1, "s"), (2, long)], "source_key int, source_name string")
    calendar = build_calendar(spark, "2020-01-01", "2020-01-31")
    found = {(r.table_name, r.column_name, r.rule): r.violations for r in check_tables(facts, accounts, sources, calendar.unionByName(calendar.limit(1))).collect()}
    fact, account, source = "fact_financials", "dim_account", "dim_source"
    assert found == {
        (fact, "account_key", "fk"): 1, (fact, "source_key", "fk"): 1, (fact, "period_start_key", "fk"): 1, (fact, "period_end_key", "fk"): 1,
        (fact, "fact_key", "unique"): 2, (fact, "amount", "not_null"): 1, (fact, "currency", "not_null"): 1,
        (fact, "currency", "length"): 1, (fact, "source_record_id", "length"): 1,
        (account, "account_key", "unique"): 2, (account, "account_id", "unique"): 2,
        **{(account, c, "not_null"): 1 for c in ("account_name", "account_type", "source_system")},
        **{(account, c, "length"): 1 for c in ("account_name", "account_type", "account_category", "parent_account_name", "source_system")},
        (source, "source_key", "unique"): 2, (source, "source_name", "unique"): 2, (source, "source_name", "length"): 1,
        ("dim_date", "date_key", "unique"): 2,
    }


def test_calendar_reaches_to_the_data_without_gaps(spark):
    lines = spark.createDataFrame([(dt.date(2020, 5, 1), dt.date(2027, 2, 3))], "period_start date, period_end date")
    first = extended_calendar(lines)
    assert first.count() == (dt.date(2027, 2, 3) - dt.date(2020, 1, 1)).days + 1
    changed = first.withColumn("month_name", F.lit("kept"))
    later = spark.createDataFrame([(dt.date(2019, 12, 30), None)], "period_start date, period_end date")
    again = extended_calendar(later, changed)
    assert again.count() == first.count() + 2 == again.select("date_key").distinct().count()
    assert again.where("month_name = 'kept'").count() == first.count()


def report(doc_id: int, day: int, amounts: dict) -> tuple:
    """A made-up report of January 2024, received on a day of February."""
    rows = [{"type": "Data", "ColData": [{"value": name}, {"value": str(amount)}]} for name, amount in amounts.items()]
    column = {"ColType": "Money", "MetaData": [{"Name": "StartDate", "Value": "2024-01-01"}, {"Name": "EndDate", "Value": "2024-01-31"}]}
    body = {"data": {"Header": {}, "Columns": {"Column": [column]}, "Rows": {"Row": {"type": "Section", "group": "Expenses", "Rows": {"Row": rows}}}}}
    return doc_id, f"{doc_id}.json", dt.datetime(2024, 2, day), json.dumps(body)


def test_later_documents_replace_figures_in_any_order(spark):
    docs = [report(1, 5, {"Rent": 100, "Power": 30}), report(2, 9, {" RENT ": 120, "Power": 0}), report(3, 9, {"Rent": 125, "Water": 8}), (4, "4.json", dt.datetime(2024, 2, 1), "{")]
    expected = {("rent", Decimal(125), 3), ("power", Decimal(30), 1), ("water", Decimal(8), 3)}
    schema = "doc_id long, source_file string, received_at timestamp_ntz, body string"
    for parts in ([docs], [docs[:1], docs[1:]], [docs[2:], docs[:2], docs[:2]], [docs + docs]):
        wh_ = new_warehouse(spark)
        for part in parts:
            figures.merge_documents(spark, wh_, spark.createDataFrame(part, schema))
        assert {(r.account_name.lower(), r.amount, r.doc_id) for r in figures.read_figures(spark, wh_).collect()} == expected
        assert {r.error for r in jobs.read_quarantine(spark, wh_).collect()} == {"invalid_json"}


def test_reconciled_totals_are_those_of_the_figures(spark, data_root):
    folder = f"{data_root}/sf0.01"
    merged, both = job_queries.merge_documents(spark, folder).cache(), job_queries.reconcile_sources(spark, folder).cache()
    key = ["account_id", "period_start", "period_end", "source_record_id", "currency"]
    assert merged.count() == merged.select(key).distinct().count() > 0
    for source, column in (("quickbooks", "report_total"), ("rootfi", "statement_total")):
        total = merged.where(F.col("source_system") == source).agg(F.sum("amount")).first()[0]
        assert total == both.agg(F.sum(column)).first()[0]
    assert both.where("difference IS NOT NULL AND difference != report_total - statement_total").count() == 0
