"""Line-level queries over a landing folder's flat line feed.

Each function reads ``ledger_lines`` (and ``category_rules`` where categories
are needed) from a landing folder and returns one step of normalisation, with
its reference SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finledger.operators import categories, normalize, warehouse
from finledger.plans.reference_sql import category_sql, with_staged
from finledger.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines")


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_rules")


NORMALIZE_LINES_SQL = with_staged(f"""
SELECT line_id, account_id, account_name, account_type,
       {category_sql('account_name', 'account_type', 'parent_account')} AS account_category,
       parent_account, source_system, source_account_id, period_start, period_end, amount, currency,
       source_record_id
FROM ref_accepted""")


def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_lines(_lines(spark, folder), _rules(spark, folder))


ASSIGN_ACCOUNT_IDS_SQL = with_staged("SELECT line_id, account_id FROM ref_status WHERE raw_account_name IS NOT NULL")


def assign_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.assign_account_ids(_lines(spark, folder))


PARSE_PERIODS_SQL = with_staged("SELECT line_id, period_start, period_end FROM ref_staged")


def parse_periods(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.parse_periods(_lines(spark, folder))


CLEAN_AMOUNTS_SQL = with_staged(
    "SELECT line_id, amount FROM ref_staged WHERE raw_amount IS NOT NULL AND raw_amount <> 0"
)


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.clean_amounts(_lines(spark, folder))


SPLIT_REJECTS_SQL = with_staged("""
SELECT line_id, source_system, raw_account_name AS account_name, raw_account_type AS account_type,
       parent_account, raw_period_start AS period_start, raw_period_end AS period_end,
       raw_amount AS amount, raw_currency AS currency,
       CASE status
         WHEN 'AttributeError' THEN 'account_name is missing'
         WHEN 'ValueError' THEN 'invalid or missing period date: start=' || coalesce(raw_period_start, 'NULL')
                                || ', end=' || coalesce(raw_period_end, 'NULL')
         ELSE 'amount is missing or not a number' END AS error_message,
       status AS error_type
FROM ref_status WHERE status IS NOT NULL AND status <> 'zero'""")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.split_rejects(_lines(spark, folder))


CATEGORIZE_ACCOUNTS_SQL = with_staged(f"""
SELECT account_name, account_type, parent_account,
       {category_sql('account_name', 'account_type', 'parent_account')} AS account_category
FROM (SELECT DISTINCT account_name, account_type, parent_account FROM ref_staged WHERE raw_account_name IS NOT NULL)""")


def categorize_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.categorize_accounts(_lines(spark, folder), _rules(spark, folder))


CHECK_CATEGORIES_SQL = "SELECT category, count(*) AS rules FROM category_rules WHERE category NOT IN (" + ", ".join(
    "'" + c + "'" for c in categories.STANDARD_CATEGORIES
) + ") GROUP BY category"


def check_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories.check_categories(_rules(spark, folder))


DISTINCT_ACCOUNTS_SQL = with_staged("""
SELECT account_id, f.n AS account_name, f.t AS account_type, f.p AS parent_account_id,
       f.s AS source_system, f.a AS source_account_id
FROM (SELECT account_id,
             arg_min({'n': account_name, 't': account_type, 'p': parent_account, 's': source_system,
                      'a': source_account_id}, line_id) AS f
      FROM ref_accepted GROUP BY account_id)""")


def distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.distinct_accounts(normalize.accepted_lines(_lines(spark, folder)))


BUILD_CALENDAR_SQL = with_staged("""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       year(d) || '-Q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(
        least(DATE '2020-01-01', min(period_start), min(period_end))::TIMESTAMP,
        greatest(DATE '2026-12-31', max(period_start), max(period_end))::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM ref_accepted)""")


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's calendar, stretched to every period date of the feed."""
    return warehouse.extended_calendar(normalize.accepted_lines(_lines(spark, folder)))
