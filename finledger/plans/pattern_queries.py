"""Unusual lines, sparse accounts and a forecast from a landing folder's line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finledger.operators import normalize, patterns
from finledger.plans.ledger import account_months
from finledger.plans.reference_sql import with_staged
from finledger.sources.tables import read_table


def _months(spark: SparkSession, folder: str) -> DataFrame:
    return account_months(read_table(spark, folder, "ledger_lines"), rules=None)


def flag_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines over three standard deviations from what their account usually has, for review before the books close."""
    return patterns.flag_outlier_lines(normalize.accepted_lines(read_table(spark, folder, "ledger_lines")), deviations=3.0)


ACCOUNT_GAPS_SQL = with_staged("""
SELECT account_id, arg_min(account_name, line_id) AS account_name, arg_min(account_type, line_id) AS account_type,
       strftime(min(m), '%Y-%m') AS first_month, strftime(max(m), '%Y-%m') AS last_month,
       CAST(count(DISTINCT m) AS INTEGER) AS active_months,
       CAST(datediff('month', min(m), max(m)) + 1 - count(DISTINCT m) AS INTEGER) AS missing_months,
       CAST(max(gap) AS INTEGER) AS longest_gap
FROM (SELECT *, greatest(0, coalesce(datediff('month', lag(m) OVER (PARTITION BY account_id ORDER BY m), m) - 1, 0)) AS gap
      FROM (SELECT *, date_trunc('month', period_start) AS m FROM ref_accepted))
GROUP BY account_id""")


def account_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month of every account, and the months between them without lines."""
    return patterns.account_gaps(_months(spark, folder))


def forecast_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per account type for the year after the ledger ends, with the error on the last known year."""
    return patterns.forecast_monthly_totals(_months(spark, folder).checkpoint())
