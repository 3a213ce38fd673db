"""Publish a warehouse as SQL views for ad-hoc queries.

The four star tables and the eight analytical views are registered as
temporary views under their usual names, so analysts can run SQL such as
``SELECT * FROM v_profit_loss WHERE year = :year`` with ``spark.sql(query,
args={...})``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.operators import views, warehouse
from finledger.operators.ranking import row_number_lazily
from finledger.plans import commits, jobs
from finledger.plans.ledger import account_months_from_star

VIEWS = {
    "v_monthly_summary": views.monthly_summary,
    "v_category_performance": views.category_performance,
    "v_profit_loss": views.profit_loss,
    "v_yoy_growth": views.yoy_growth,
    "v_top_accounts_yearly": functools.partial(views.top_accounts_yearly, number=row_number_lazily),
    "v_top_accounts_quarterly": functools.partial(views.top_accounts_quarterly, number=row_number_lazily),
    "v_trend_analysis": views.trend_analysis,
}

# The column that adds up to an object's control total, whichever it has.
AMOUNT_COLUMNS = ("amount", "total_amount", "month_total", "current_amount", "net_profit")


def publish_views(spark: SparkSession, wh_: commits.Warehouse) -> list[str]:
    """Register the warehouse's tables and views as of now; returns the names registered.

    This reads no data. Views answer from the stored tables when they are queried, and
    all of them from the same loads: publish again to see later ones.
    """
    state = commits.current(spark, wh_)
    facts, accounts = jobs.read_facts(spark, wh_, state), jobs.read_accounts(spark, wh_, state)
    sources = jobs.read_sources(spark, wh_, state)
    frames: dict[str, DataFrame] = {
        "fact_financials": facts.select(*warehouse.FACT_COLUMNS),
        "dim_account": accounts,
        "dim_source": sources,
        "dim_date": jobs.read_calendar(spark, wh_, state),
    }
    months = account_months_from_star(facts, accounts)
    for name, view in VIEWS.items():
        frames[name] = view(months)
    frames["v_ai_financial_data"] = wide_view(facts, accounts, sources)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def control_totals(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count and total amount of each published name, as SQL on it sees them."""

    def summed(name: str) -> DataFrame:
        amount = next((c for c in AMOUNT_COLUMNS if c in spark.table(name).columns), "NULL")
        return spark.sql(f"SELECT '{name}' AS object_name, count(*) AS row_count, CAST(sum({amount}) AS DECIMAL(38,2)) AS total FROM {name}")

    return functools.reduce(DataFrame.unionByName, map(summed, names))


def wide_view(facts: DataFrame, accounts: DataFrame, sources: DataFrame) -> DataFrame:
    """One wide row per fact of a loaded warehouse (the wide ledger over the star)."""
    rows = (
        facts.join(accounts.select("account_key", "account_name", "account_type", "account_category",
                                   F.col("parent_account_name").alias("parent_account")), "account_key")
        .join(sources.select("source_key", F.col("source_name").alias("source_system")), "source_key")
        .withColumn("period_start", F.to_date(F.col("period_start_key").cast("string"), "yyyyMMdd"))
        .withColumn("period_end", F.to_date(F.col("period_end_key").cast("string"), "yyyyMMdd"))
    )
    return warehouse.wide_ledger(rows)
