"""The two JSON document formats: hand-worked fixtures and a brute-force walk of real documents."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from finledger.plans.commits import Warehouse
from finledger.plans.jobs import column_report_lines, period_statement_lines, stage_documents
from finledger.sources import column_reports as cr
from finledger.sources.documents import nesting

from . import brute_documents as brute

COLUMN_REPORT = {
    "data": {
        "Header": {"ReportName": "ProfitAndLoss", "Currency": "USD"},
        "Columns": {
            "Column": [
                {"ColTitle": "", "ColType": "Account"},
                {"ColTitle": "Jan 2024", "ColType": "Money", "MetaData": [
                    {"Name": "StartDate", "Value": "2024-01-01"}, {"Name": "EndDate", "Value": "2024-01-31"}]},
                {"ColTitle": "Feb 2024", "ColType": "Money", "MetaData": [
                    {"Name": "StartDate", "Value": "2024-02-01"}, {"Name": "EndDate", "Value": "2024-02-29"}]},
                {"ColTitle": "Total", "ColType": "Money"},
            ]
        },
        "Rows": {
            "Row": [
                {"type": "Section", "group": "Income", "Rows": {"Row": {"type": "Data", "ColData": [
                    {"value": " Widgets "}, {"value": "$1,000.00"}, {"value": "1500"}, {"value": "2500"}]}}},
                {"type": "Section", "group": "Expenses", "Rows": {"Row": [
                    {"type": "Data", "ColData": [{"value": "Payroll"}, {"value": "300"}, {"value": "0.00"}],
                     "Rows": {"Row": [{"type": "Data", "ColData": [
                         {"value": "Bonus"}, {"value": "(50)"}, {"value": "-20"}]}]}}]}},
                {"type": "Data", "ColData": [{"value": "Suspense"}, {"value": "7"}]},
            ]
        },
    }
}

PERIOD_STATEMENT = {
    "data": [
        {"rootfi_id": 11, "period_start": "2024-03-01T00:00:00-08:00", "period_end": "2024-03-31",
         "currency_id": None,
         "revenue": [{"name": "Trading", "value": 900, "line_items": [
             {"name": "Products", "value": 900, "line_items": [
                 {"name": "Gears", "value": 600, "account_id": "g1"},
                 {"name": "Bolts", "value": 300, "line_items": []}]},
             {"name": " ", "line_items": [{"name": "Pruned", "value": 99}]}]}],
         "cost_of_goods_sold": [{"name": "Direct", "value": 40}],
         "operating_expenses": [{"name": "Overheads", "line_items": [
             {"name": "Rent", "value": 200}, {"name": "Unused", "value": None}]}]},
        {"rootfi_id": 12, "period_start": "2024-04-01",
         "revenue": [{"name": "Trading", "line_items": [{"name": "Gears", "value": 5}]}]},
    ]
}

RECEIVED = dt.datetime(2024, 5, 1)


def _docs(spark, bodies):
    rows = [(i + 1, f"landing/doc_{i + 1}.json", RECEIVED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, source_file string, received_at timestamp_ntz, body string")


def test_column_report_fixture(spark):
    docs = _docs(spark, [json.dumps(COLUMN_REPORT)])
    got = Counter(
        (r.account_name, r.account_type, r.parent_account, r.period_start, r.amount)
        for r in cr.unpivot_report_cells(docs).collect()
    )
    assert got == Counter([
        ("Widgets", "revenue", None, "2024-01-01", 1000.0),
        ("Widgets", "revenue", None, "2024-02-01", 1500.0),
        ("Widgets", "revenue", None, None, 2500.0),
        ("Payroll", "expense", None, "2024-01-01", 300.0),
        ("Bonus", "expense", "Payroll", "2024-02-01", -20.0),
        ("Suspense", "other", None, "2024-01-01", 7.0),
    ])
    periods = [(r.ordinal, r.title, r.start_date) for r in cr.report_periods(docs).collect()]
    assert periods == [(0, "Jan 2024", "2024-01-01"), (1, "Feb 2024", "2024-02-01"), (2, "Total", None)]


def test_document_line_ids_follow_reading_order(spark):
    docs = _docs(spark, [json.dumps(COLUMN_REPORT)])
    lines = column_report_lines(docs).orderBy("line_id").collect()
    assert [(r.account_name, r.period_start) for r in lines][:3] == [
        ("Widgets", "2024-01-01"), ("Widgets", "2024-02-01"), ("Widgets", None)]
    statements = period_statement_lines(_docs(spark, [json.dumps(PERIOD_STATEMENT)])).orderBy("line_id").collect()
    assert [r.account_name for r in statements] == ["Gears", "Bolts", "Rent"]


def test_documents_from_raw_files(spark, tmp_path):
    from finledger.sources.documents import read_document_files

    (tmp_path / "a.json").write_text(json.dumps(COLUMN_REPORT))
    (tmp_path / "b.json").write_text('{"data": {"Header": {}')
    docs = read_document_files(spark, str(tmp_path))
    errors = {r.source_file.rsplit("/", 1)[-1]: r.error for r in cr.validate_column_reports(docs).collect()}
    assert errors == {"a.json": None, "b.json": "invalid_json"}
    assert cr.unpivot_report_cells(docs).count() == 6
    assert docs.select("doc_id").distinct().count() == 2


def test_line_ids_differ_within_a_document(spark):
    period = {"period_start": "2024-01-01", "period_end": "2024-01-31", "revenue": [{"line_items": [{"name": "A", "value": 1}, {"name": "B", "value": 2}]}]}
    lines = period_statement_lines(_docs(spark, [json.dumps({"data": [period, period]})]))
    assert lines.select("line_id").distinct().count() == 4


def test_nesting_counts_levels_not_objects(spark):
    """The walk of a document takes as many steps as it has levels, however many rows it holds."""
    flat = '{"rows": [' + ",".join(['{"name": "x"}'] * 500) + "]}"
    texts = [flat, '{"a": "{{{", "b": "\\"{", "c": {"d": {}}}', "[]", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, body string").select("i", nesting(F.col("body")).alias("n")).collect()
    assert {r.i: r.n for r in rows} == {0: 2, 1: 3, 2: 0, 3: 0}


def test_documents_of_one_file_are_loaded_by_all_cores(spark, tmp_path):
    docs = _docs(spark, [json.dumps(COLUMN_REPORT)] * 64).coalesce(1)
    valid, _ = stage_documents(Warehouse(str(tmp_path)), docs, cr.validation_error, "a")
    assert valid.select(F.input_file_name()).distinct().count() == spark.sparkContext.defaultParallelism
    assert valid.count() == 64


def test_lines_are_numbered_without_a_shuffle(spark):
    reports, statements = (_docs(spark, [json.dumps(d)]) for d in (COLUMN_REPORT, PERIOD_STATEMENT))
    for lines in (column_report_lines(reports), period_statement_lines(statements)):
        assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
