"""Reports over a landing folder's flat line feed.

Each function reads ``ledger_lines`` and ``category_rules`` from a landing
folder, builds the monthly ledger and returns one report. The defaults of the
parameterised reports are the dashboard's usual questions (the 2024 year,
its first quarters). Each report has its reference SQL beside it: the same
result stated in DuckDB over the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finledger.operators import analyses, dashboard, views
from finledger.plans.ledger import account_months
from finledger.plans.reference_sql import avg_sql, pct_sql, with_ledger
from finledger.sources.tables import read_table


def monthly_ledger(spark: SparkSession, folder: str, shared: bool = False) -> DataFrame:
    """The monthly ledger of a landing folder's line feed.

    With ``shared`` the aggregate is checkpointed to the session's checkpoint
    directory first: reports that read it several times (a self-join, a
    scalar subquery, several datasets) then read that small table instead of
    aggregating the lines once per use, and lost executors cannot force the
    aggregation to run again.
    """
    months = account_months(read_table(spark, folder, "ledger_lines"), read_table(spark, folder, "category_rules"))
    return months.checkpoint(eager=True) if shared else months


# --- views -------------------------------------------------------------------

_MONTHLY_SUMMARY_BODY = f"""
SELECT year, quarter, month, year_month, year_quarter, month_name, account_type,
       count(DISTINCT account_id) AS account_count,
       sum(amount) AS total_amount,
       {avg_sql('sum(amount)', 'count(*)')} AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM ledger GROUP BY year, quarter, month, year_month, year_quarter, month_name, account_type"""

MONTHLY_SUMMARY_SQL = with_ledger(_MONTHLY_SUMMARY_BODY)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.monthly_summary(monthly_ledger(spark, folder))


_CATEGORY_PERFORMANCE_BODY = f"""
SELECT account_category, account_type, year, quarter, year_quarter,
       count(DISTINCT account_id) AS account_count, count(*) AS transaction_count,
       sum(amount) AS total_amount, {avg_sql('sum(amount)', 'count(*)')} AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM ledger WHERE account_category IS NOT NULL
GROUP BY account_category, account_type, year, quarter, year_quarter"""

CATEGORY_PERFORMANCE_SQL = with_ledger(_CATEGORY_PERFORMANCE_BODY)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return views.category_performance(monthly_ledger(spark, folder))


_PROFIT_LOSS_BODY = f"""
SELECT year, quarter, year_quarter, revenue, cogs, expenses,
       revenue - cogs AS gross_profit, revenue - cogs - expenses AS net_profit,
       {pct_sql('revenue - cogs - expenses', 'revenue')} AS profit_margin_percent
FROM (SELECT year, quarter, year_quarter,
             sum(CASE WHEN account_type = 'revenue' THEN amount ELSE 0 END) AS revenue,
             sum(CASE WHEN account_type = 'cogs' THEN amount ELSE 0 END) AS cogs,
             sum(CASE WHEN account_type = 'expense' THEN amount ELSE 0 END) AS expenses
      FROM ledger GROUP BY year, quarter, year_quarter)"""

PROFIT_LOSS_SQL = with_ledger(_PROFIT_LOSS_BODY)


def profit_loss(spark: SparkSession, folder: str) -> DataFrame:
    return views.profit_loss(monthly_ledger(spark, folder))


PROFIT_LOSS_BY_CURRENCY_SQL = with_ledger(f"""
SELECT currency, year, quarter, year_quarter, revenue, cogs, expenses,
       revenue - cogs AS gross_profit, revenue - cogs - expenses AS net_profit,
       {pct_sql('revenue - cogs - expenses', 'revenue')} AS profit_margin_percent
FROM (SELECT currency, year, quarter, year_quarter,
             sum(CASE WHEN account_type = 'revenue' THEN amount ELSE 0 END) AS revenue,
             sum(CASE WHEN account_type = 'cogs' THEN amount ELSE 0 END) AS cogs,
             sum(CASE WHEN account_type = 'expense' THEN amount ELSE 0 END) AS expenses
      FROM ledger GROUP BY currency, year, quarter, year_quarter)""")


def profit_loss_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly profit and loss per currency: the ledger mixes currencies without conversion."""
    months = account_months(
        read_table(spark, folder, "ledger_lines"), read_table(spark, folder, "category_rules"), by=("currency",)
    )
    return views.profit_loss(months, by=("currency",))


_YOY_CTE = """,
yoy_years AS (SELECT account_category, account_type, year, sum(amount) AS amt FROM ledger GROUP BY ALL),
yoy AS (
  SELECT c.account_category, c.account_type, c.year AS current_year, c.amt AS current_amount,
         p.amt AS previous_amount, coalesce(c.amt - p.amt, c.amt) AS absolute_growth,
         """ + pct_sql("c.amt - p.amt", "p.amt") + """ AS growth_percent
  FROM yoy_years c LEFT JOIN yoy_years p
    ON c.account_category IS NOT DISTINCT FROM p.account_category
   AND c.account_type = p.account_type AND c.year = p.year + 1
  WHERE c.year <> (SELECT min(year) FROM ledger)
)"""

YOY_GROWTH_SQL = with_ledger(_YOY_CTE + "\nSELECT * FROM yoy")


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return views.yoy_growth(monthly_ledger(spark, folder, shared=True))


_TOP_YEARLY_CTE = f""",
top_yearly AS (
  SELECT account_name, account_type, account_category, year,
         count(*) AS transaction_count, sum(amount) AS total_amount,
         {avg_sql('sum(amount)', 'count(*)')} AS avg_amount,
         CAST(row_number() OVER (PARTITION BY account_type, year
                                 ORDER BY sum(amount) DESC, account_name, account_category) AS INTEGER) AS rank_in_type_year
  FROM ledger GROUP BY account_name, account_type, account_category, year
)"""

TOP_ACCOUNTS_YEARLY_SQL = with_ledger(_TOP_YEARLY_CTE + "\nSELECT * FROM top_yearly")


def top_accounts_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return views.top_accounts_yearly(monthly_ledger(spark, folder))


TOP_ACCOUNTS_QUARTERLY_SQL = with_ledger(f"""
SELECT account_name, account_type, account_category, year, quarter, year_quarter,
       count(*) AS transaction_count, sum(amount) AS total_amount,
       {avg_sql('sum(amount)', 'count(*)')} AS avg_amount,
       CAST(row_number() OVER (PARTITION BY account_type, year_quarter
                               ORDER BY sum(amount) DESC, account_name, account_category) AS INTEGER) AS rank_in_quarter
FROM ledger GROUP BY account_name, account_type, account_category, year, quarter, year_quarter""")


def top_accounts_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return views.top_accounts_quarterly(monthly_ledger(spark, folder))


_TREND_CTE = """,
trend_months AS (SELECT account_type, year, month, year_month, sum(amount) AS month_total FROM ledger GROUP BY ALL),
trend_prev AS (SELECT *, lag(month_total) OVER (PARTITION BY account_type ORDER BY year, month) AS prev FROM trend_months),
trend AS (
  SELECT account_type, year, month, year_month, month_total, prev AS prev_month_total,
         month_total - prev AS mom_change, """ + pct_sql("month_total - prev", "prev") + """ AS mom_change_percent
  FROM trend_prev
)"""

TREND_ANALYSIS_SQL = with_ledger(_TREND_CTE + "\nSELECT * FROM trend")


def trend_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return views.trend_analysis(monthly_ledger(spark, folder))


# --- analyses ----------------------------------------------------------------

PERIOD_PROFIT_SQL = with_ledger("""
SELECT rev - costs AS net_profit, rev AS total_revenue, costs AS total_costs
FROM (SELECT sum(amount) FILTER (WHERE account_type = 'revenue') AS rev,
             sum(amount) FILTER (WHERE account_type IN ('cogs', 'expense')) AS costs
      FROM ledger WHERE year = 2024 AND quarter = 1)""")


def period_profit(spark: SparkSession, folder: str, year: int = 2024, quarter: int = 1) -> DataFrame:
    return analyses.period_profit(monthly_ledger(spark, folder), year, quarter)


SIGNED_PROFIT_SQL = with_ledger("""
SELECT revenue, costs, revenue - costs AS profit
FROM (SELECT coalesce(sum(amount) FILTER (WHERE account_type = 'revenue'), 0) AS revenue,
             coalesce(sum(amount) FILTER (WHERE account_type <> 'revenue'), 0) AS costs
      FROM ledger WHERE year_quarter = '2024-Q1')""")


def signed_profit(spark: SparkSession, folder: str, year_quarter: str = "2024-Q1") -> DataFrame:
    return analyses.signed_profit(monthly_ledger(spark, folder), year_quarter)


MONTHLY_TOTALS_SQL = with_ledger("""
SELECT year_month, month_name, sum(amount) AS total
FROM ledger WHERE year = 2024 AND account_type = 'revenue'
GROUP BY year_month, month_name ORDER BY year_month""")


def monthly_totals(spark: SparkSession, folder: str, year: int = 2024, account_type: str = "revenue") -> DataFrame:
    return analyses.monthly_totals(monthly_ledger(spark, folder), year, account_type)


CATEGORY_INCREASE_SQL = with_ledger(""",
inc AS (SELECT account_category,
               sum(amount) FILTER (WHERE year = 2024) AS cur,
               coalesce(sum(amount) FILTER (WHERE year = 2023), 0) AS prev
        FROM ledger WHERE account_type = 'expense' GROUP BY account_category)
SELECT account_category, cur AS current_total, prev AS previous_total, cur - prev AS increase,
       """ + pct_sql("cur - prev", "prev") + """ AS increase_percent
FROM inc WHERE cur IS NOT NULL ORDER BY increase DESC, account_category LIMIT 10""")


def category_increase(spark: SparkSession, folder: str, year: int = 2024, n: int = 10) -> DataFrame:
    return analyses.category_increase(monthly_ledger(spark, folder), year, n)


COMPARE_PERIODS_SQL = with_ledger(""",
cmp AS (SELECT account_type,
               coalesce(sum(amount) FILTER (WHERE year_quarter = '2024-Q1'), 0) AS total_a,
               coalesce(sum(amount) FILTER (WHERE year_quarter = '2024-Q2'), 0) AS total_b
        FROM ledger WHERE year_quarter IN ('2024-Q1', '2024-Q2') GROUP BY account_type)
SELECT account_type, total_a, total_b, total_b - total_a AS change,
       """ + pct_sql("total_b - total_a", "total_a") + """ AS percent_change FROM cmp""")


def compare_periods(spark: SparkSession, folder: str, a: str = "2024-Q1", b: str = "2024-Q2") -> DataFrame:
    return analyses.compare_periods(monthly_ledger(spark, folder), a, b)


MONTHLY_MARGINS_SQL = with_ledger(""",
mm AS (SELECT year_month,
              coalesce(sum(amount) FILTER (WHERE account_type = 'revenue'), 0) AS revenue,
              coalesce(sum(amount) FILTER (WHERE account_type IN ('cogs', 'expense')), 0) AS costs
       FROM ledger WHERE year = 2024 GROUP BY year_month)
SELECT year_month, revenue, costs, revenue - costs AS profit,
       """ + pct_sql("revenue - costs", "revenue") + """ AS profit_margin_percent FROM mm""")


def monthly_margins(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return analyses.monthly_margins(monthly_ledger(spark, folder), year)


CATEGORY_BREAKDOWN_SQL = with_ledger(f"""
SELECT CAST(quarter AS INTEGER) AS quarter, account_category, count(DISTINCT account_id) AS account_count,
       sum(amount) AS total_amount, {avg_sql('sum(amount)', 'count(*)')} AS avg_transaction
FROM ledger WHERE year = 2024 GROUP BY quarter, account_category""")


def category_breakdown(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return analyses.category_breakdown(monthly_ledger(spark, folder), year)


PERIOD_TOTAL_SQL = with_ledger("""
SELECT sum(amount) AS total FROM ledger WHERE account_type = 'expense' AND year = 2024 AND quarter = 2""")


def period_total(
    spark: SparkSession, folder: str, account_type: str = "expense", year: int = 2024, quarter: int = 2
) -> DataFrame:
    return analyses.period_total(monthly_ledger(spark, folder), account_type, year, quarter)


TOTALS_BY_CATEGORY_SQL = with_ledger("""
SELECT account_category, sum(amount) AS total FROM ledger
WHERE account_type = 'expense' AND year = 2024
GROUP BY account_category ORDER BY total DESC, account_category LIMIT 5""")


def totals_by_category(
    spark: SparkSession, folder: str, account_type: str = "expense", year: int = 2024, n: int | None = 5
) -> DataFrame:
    return analyses.totals_by_category(monthly_ledger(spark, folder), account_type, year, n)


LEDGER_STATS_SQL = with_ledger("SELECT count(*) AS facts, max(year) AS latest_year FROM ledger")


def ledger_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.ledger_stats(monthly_ledger(spark, folder))


QOQ_GROWTH_SQL = with_ledger(""",
qq AS (SELECT quarter, sum(amount) AS total FROM ledger
       WHERE year = 2024 AND account_type = 'revenue' GROUP BY quarter),
qp AS (SELECT quarter, total, lag(total) OVER (ORDER BY quarter) AS previous_total FROM qq)
SELECT quarter, total, previous_total, """ + pct_sql("total - previous_total", "previous_total") + """ AS percent_change FROM qp""")


def qoq_growth(spark: SparkSession, folder: str, year: int = 2024, account_type: str = "revenue") -> DataFrame:
    return analyses.qoq_growth(monthly_ledger(spark, folder), year, account_type)


ACCOUNT_GROWTH_SQL = with_ledger(""",
ag AS (SELECT account_name, year, sum(amount) AS yearly_total FROM ledger
       WHERE account_type = 'revenue' GROUP BY account_name, year),
agp AS (SELECT *, lag(yearly_total) OVER (PARTITION BY account_name ORDER BY year) AS previous_year_total FROM ag)
SELECT account_name, year, yearly_total, previous_year_total,
       """ + pct_sql("yearly_total - previous_year_total", "previous_year_total") + """ AS growth FROM agp""")


def account_growth(spark: SparkSession, folder: str, account_type: str = "revenue") -> DataFrame:
    return analyses.account_growth(monthly_ledger(spark, folder), account_type)


TOP_N_ACCOUNTS_SQL = with_ledger("""
SELECT account_name, account_category, sum(amount) AS total FROM ledger
WHERE account_type = 'expense' AND year = 2024
GROUP BY account_name, account_category ORDER BY total DESC, account_name, account_category LIMIT 10""")


def top_n_accounts(
    spark: SparkSession,
    folder: str,
    account_type: str = "expense",
    year: int = 2024,
    n: int = 10,
    by_category: bool = True,
) -> DataFrame:
    return analyses.top_n_accounts(monthly_ledger(spark, folder), account_type, year, n, by_category)


# --- dashboard ----------------------------------------------------------------

MONTHLY_SUMMARY_REPORT_SQL = with_ledger(
    f", ms AS ({_MONTHLY_SUMMARY_BODY})\n"
    "SELECT * FROM ms WHERE year = 2024 AND account_type = 'expense' ORDER BY year DESC, month DESC"
)


def monthly_summary_report(
    spark: SparkSession, folder: str, year: int = 2024, account_type: str = "expense"
) -> DataFrame:
    return dashboard.monthly_summary_report(monthly_ledger(spark, folder), year, account_type)


CATEGORY_PERFORMANCE_REPORT_SQL = with_ledger(
    f", cp AS ({_CATEGORY_PERFORMANCE_BODY})\nSELECT * FROM cp WHERE account_type = 'expense' ORDER BY total_amount DESC"
)


def category_performance_report(spark: SparkSession, folder: str, account_type: str = "expense") -> DataFrame:
    return dashboard.category_performance_report(monthly_ledger(spark, folder), account_type)


PROFIT_LOSS_REPORT_SQL = with_ledger(
    f", pl AS ({_PROFIT_LOSS_BODY})\n"
    "SELECT year, quarter, year_quarter, revenue, cogs, expenses, gross_profit, net_profit,\n"
    "       nullif(profit_margin_percent, 0) AS profit_margin_percent\n"
    "FROM pl WHERE year = 2024 ORDER BY year DESC, quarter DESC"
)


def profit_loss_report(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return dashboard.profit_loss_report(monthly_ledger(spark, folder), year)


YOY_GROWTH_REPORT_SQL = with_ledger(
    _YOY_CTE
    + "\nSELECT account_category, account_type, current_year, current_amount, previous_amount, absolute_growth,\n"
    "       nullif(growth_percent, 0) AS growth_percent\n"
    "FROM yoy WHERE current_year = 2024 ORDER BY current_year DESC, growth_percent DESC NULLS LAST"
)


def yoy_growth_report(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return dashboard.yoy_growth_report(monthly_ledger(spark, folder, shared=True), year)


TOP_ACCOUNTS_REPORT_SQL = with_ledger(
    _TOP_YEARLY_CTE + "\nSELECT * FROM top_yearly WHERE rank_in_type_year <= 10 ORDER BY year DESC, total_amount DESC"
)


def top_accounts_report(
    spark: SparkSession,
    folder: str,
    account_type: str = "",
    year: int = 0,
    period: str = "yearly",
    limit: int = 10,
) -> DataFrame:
    return dashboard.top_accounts_report(monthly_ledger(spark, folder), account_type, year, period, limit)


TREND_REPORT_SQL = with_ledger(
    _TREND_CTE
    + "\nSELECT account_type, year, month, year_month, month_total, prev_month_total, mom_change,\n"
    "       nullif(mom_change_percent, 0) AS mom_change_percent\n"
    "FROM trend WHERE year = 2024 AND account_type = 'revenue' ORDER BY year DESC, month DESC"
)


def trend_report(spark: SparkSession, folder: str, year: int = 2024, account_type: str = "revenue") -> DataFrame:
    return dashboard.trend_report(monthly_ledger(spark, folder), year, account_type)


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_overview(monthly_ledger(spark, folder, shared=True))


DASHBOARD_KPIS_SQL = with_ledger(
    f", pl AS ({_PROFIT_LOSS_BODY})\n"
    "SELECT coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(net_profit), 0) AS total_net_profit,\n"
    "       coalesce(sum(expenses), 0) AS total_expenses,\n"
    "       coalesce(arg_max({'m': profit_margin_percent}, year * 10 + quarter).m, 0) AS latest_margin\n"
    "FROM pl"
)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_kpis(monthly_ledger(spark, folder))


EXPENSE_CATEGORY_SHARE_SQL = with_ledger(f""", cp AS ({_CATEGORY_PERFORMANCE_BODY}),
cats AS (SELECT account_category, sum(total_amount) AS cat_total, max(total_amount) AS best FROM cp
         WHERE account_type = 'expense' GROUP BY account_category),
g AS (SELECT *, sum(cat_total) OVER () AS grand FROM cats),
ranked AS (SELECT *, row_number() OVER (ORDER BY best DESC, account_category) AS rnk,
                  CAST((200 * cat_total + grand) * 100 AS HUGEINT) AS n, CAST(grand * 200 AS HUGEINT) AS d FROM g)
SELECT CAST(rnk AS INTEGER) AS rank, account_category, substr(account_category, 1, 25) AS label,
       CAST((n - ((n % d) + d) % d) // d AS INTEGER) AS share
FROM ranked WHERE rnk <= 6""")


def expense_category_share(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return dashboard.expense_category_share(monthly_ledger(spark, folder), n)


LATEST_REVENUE_TREND_SQL = with_ledger(
    _TREND_CTE
    + """,
newest AS (SELECT year, month, year_month, month_total FROM trend
           WHERE account_type = 'revenue'
             AND year = (SELECT max(year) FROM ledger WHERE account_type = 'revenue')
           ORDER BY year DESC, month DESC LIMIT 12)
SELECT year_month, month_total FROM newest ORDER BY year, month"""
)


def latest_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.latest_revenue_trend(monthly_ledger(spark, folder, shared=True))


LATEST_TOP_ACCOUNTS_SQL = with_ledger(
    _TOP_YEARLY_CTE
    + """
SELECT account_type, rank_in_type_year, account_name,
       CASE WHEN length(account_name) > 20 THEN substr(account_name, 1, 20) || '...' ELSE account_name END AS label,
       total_amount
FROM top_yearly
WHERE year = (SELECT max(year) FROM ledger) AND rank_in_type_year <= 5 AND account_type IN ('expense', 'revenue')
ORDER BY account_type, rank_in_type_year"""
)


def latest_top_accounts(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return dashboard.latest_top_accounts(monthly_ledger(spark, folder, shared=True), n)


PROFIT_LOSS_SERIES_SQL = with_ledger(
    f", pl AS ({_PROFIT_LOSS_BODY})\nSELECT year_quarter AS period, revenue, expenses, net_profit FROM pl ORDER BY period DESC"
)


def profit_loss_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.profit_loss_series(monthly_ledger(spark, folder))
