"""Physical plans: no Python in the hot path, windows over aggregates, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from finledger.operators import views
from finledger.plans import ledger_reports as lr
from finledger.plans.job_queries import new_warehouse
from finledger.plans.ledger import account_months_from_star
from finledger.plans.star_queries import build_star
from finledger.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for fn in (lr.profit_loss, lr.trend_analysis, lr.top_accounts_report, lr.expense_category_share):
        plan = _plan(fn(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(lr.profit_loss(spark, f"{data_root}/sf0.001"))
    assert "extracted_at" not in plan
    assert "ReadSchema" in plan


def test_windows_run_on_aggregated_rows(spark, data_root):
    df = lr.trend_analysis(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


def test_year_filter_prunes_fact_partitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    star = build_star(
        read_table(spark, folder, "ledger_lines"),
        read_table(spark, folder, "category_rules"),
        read_table(spark, folder, "account_dim"),
        read_table(spark, folder, "source_dim"),
    )
    path = new_warehouse(spark).path("facts")
    star.facts.write.partitionBy("year").parquet(path)
    facts = spark.read.parquet(path)
    months = account_months_from_star(facts, star.accounts)
    report = views.profit_loss(months.where(F.col("year") == 2024))
    plan = _plan(report)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    rows = report.collect()
    assert rows and all(r.year == 2024 for r in rows)
