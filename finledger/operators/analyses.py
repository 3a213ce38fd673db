"""Parameterised analyses over the monthly ledger.

These are the questions analysts ask of the ledger: one quarter's profit, a
year's monthly totals, category increases, quarter comparisons, margins,
breakdowns and rankings. Filters come first so that Spark prunes them into the
ledger's aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions.dates import month_name_of, year_month_label, year_quarter_label
from finledger.functions.money import TOTAL, exact_avg, pct


def _sum_where(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("total"))).cast(TOTAL)


def period_profit(months: DataFrame, year: int, quarter: int) -> DataFrame:
    """One quarter's revenue, costs (COGS and expenses) and net profit.

    Each side is NULL when it has no lines, and so is the profit then.
    Type ``other`` is ignored.
    """
    q = months.where((F.col("year") == year) & (F.col("quarter") == quarter))
    g = q.agg(
        _sum_where(F.col("account_type") == "revenue").alias("total_revenue"),
        _sum_where(F.col("account_type").isin("cogs", "expense")).alias("total_costs"),
    )
    return g.select(
        (F.col("total_revenue") - F.col("total_costs")).cast(TOTAL).alias("net_profit"),
        "total_revenue",
        "total_costs",
    )


def signed_profit(months: DataFrame, year_quarter: str) -> DataFrame:
    """One quarter's revenue less every other type, ``other`` included; 0 when empty."""
    q = months.where(year_quarter_label(F.col("year"), F.col("quarter")) == year_quarter)
    is_revenue = F.col("account_type") == "revenue"
    g = q.agg(
        F.coalesce(_sum_where(is_revenue), F.lit(0).cast(TOTAL)).alias("revenue"),
        F.coalesce(_sum_where(~is_revenue), F.lit(0).cast(TOTAL)).alias("costs"),
    )
    return g.select("revenue", "costs", (F.col("revenue") - F.col("costs")).cast(TOTAL).alias("profit"))


def monthly_totals(months: DataFrame, year: int, account_type: str) -> DataFrame:
    """Total per month of one year and account type, ascending."""
    q = months.where((F.col("year") == year) & (F.col("account_type") == account_type))
    g = q.groupBy("year", "month").agg(F.sum("total").cast(TOTAL).alias("total"))
    return g.orderBy("year", "month").select(
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
        month_name_of(F.col("month")).alias("month_name"),
        "total",
    )


def category_increase(months: DataFrame, year: int, n: int = 10, how: str = "left") -> DataFrame:
    """Expense categories ranked by increase over the prior year.

    With ``how='left'`` a category new this year has a previous total of 0 and
    a NULL percent; ``how='inner'`` keeps only categories seen in both years.
    Ties at the cut go to the category that sorts first.
    """
    expense = months.where((F.col("account_type") == "expense") & F.col("year").isin(year, year - 1))
    g = expense.groupBy("account_category").agg(
        _sum_where(F.col("year") == year).alias("current_total"),
        _sum_where(F.col("year") == year - 1).alias("previous_total"),
    )
    g = g.where(F.col("current_total").isNotNull())
    if how == "inner":
        g = g.where(F.col("previous_total").isNotNull())
    elif how != "left":
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    g = g.withColumn("previous_total", F.coalesce(F.col("previous_total"), F.lit(0).cast(TOTAL)))
    increase = (F.col("current_total") - F.col("previous_total")).cast(TOTAL)
    out = g.select(
        "account_category",
        "current_total",
        "previous_total",
        increase.alias("increase"),
        pct(increase, F.col("previous_total")).alias("increase_percent"),
    )
    return out.orderBy(F.col("increase").desc(), F.col("account_category").asc()).limit(n)


def compare_periods(months: DataFrame, a: str, b: str) -> DataFrame:
    """Per account type, the totals of quarters ``a`` and ``b`` (e.g. ``2024-Q1``) and their change."""
    yq = year_quarter_label(F.col("year"), F.col("quarter"))
    q = months.where(yq.isin(a, b)).withColumn("yq", yq)
    zero = F.lit(0).cast(TOTAL)
    g = q.groupBy("account_type").agg(
        F.coalesce(_sum_where(F.col("yq") == a), zero).alias("total_a"),
        F.coalesce(_sum_where(F.col("yq") == b), zero).alias("total_b"),
    )
    change = (F.col("total_b") - F.col("total_a")).cast(TOTAL)
    return g.select(
        "account_type", "total_a", "total_b", change.alias("change"), pct(change, F.col("total_a")).alias("percent_change")
    )


def monthly_margins(months: DataFrame, year: int) -> DataFrame:
    """Per month of one year: revenue, costs (COGS and expenses), profit and margin."""
    q = months.where(F.col("year") == year)
    zero = F.lit(0).cast(TOTAL)
    g = q.groupBy("year", "month").agg(
        F.coalesce(_sum_where(F.col("account_type") == "revenue"), zero).alias("revenue"),
        F.coalesce(_sum_where(F.col("account_type").isin("cogs", "expense")), zero).alias("costs"),
    )
    profit = (F.col("revenue") - F.col("costs")).cast(TOTAL)
    return g.select(
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
        "revenue",
        "costs",
        profit.alias("profit"),
        pct(profit, F.col("revenue")).alias("profit_margin_percent"),
    )


def category_breakdown(months: DataFrame, year: int) -> DataFrame:
    """Per quarter and category of one year, all types merged: accounts, total, mean line."""
    q = months.where(F.col("year") == year)
    g = q.groupBy("quarter", "account_category").agg(
        F.count_distinct("account_id").alias("account_count"),
        F.sum("total").cast(TOTAL).alias("total_amount"),
        F.sum("lines").alias("n"),
    )
    return g.select(
        "quarter",
        "account_category",
        "account_count",
        "total_amount",
        exact_avg(F.col("total_amount"), F.col("n")).alias("avg_transaction"),
    )


def period_total(months: DataFrame, account_type: str, year: int, quarter: int) -> DataFrame:
    """One type's total in one quarter; NULL when nothing matches."""
    q = months.where(
        (F.col("account_type") == account_type) & (F.col("year") == year) & (F.col("quarter") == quarter)
    )
    return q.agg(F.sum("total").cast(TOTAL).alias("total"))


def totals_by_category(months: DataFrame, account_type: str, year: int, n: int | None = None) -> DataFrame:
    """Total per category of one type and year, largest first; optionally only the top ``n``."""
    q = months.where((F.col("account_type") == account_type) & (F.col("year") == year))
    g = q.groupBy("account_category").agg(F.sum("total").cast(TOTAL).alias("total"))
    ordered = g.orderBy(F.col("total").desc(), F.col("account_category").asc())
    return ordered.limit(n) if n is not None else ordered


def ledger_stats(months: DataFrame) -> DataFrame:
    """Number of ledger lines and the latest year."""
    return months.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("facts"),
        F.max("year").alias("latest_year"),
    )


def qoq_growth(months: DataFrame, year: int, account_type: str) -> DataFrame:
    """One type's quarterly totals within one year against the previous observed quarter.

    Lines are filtered to the year first, so the first quarter has no previous.
    The window sees at most four rows.
    """
    q = months.where((F.col("year") == year) & (F.col("account_type") == account_type))
    g = q.groupBy("year", "quarter").agg(F.sum("total").cast(TOTAL).alias("total"))
    w = Window.partitionBy("year").orderBy("quarter")
    with_prev = g.withColumn("previous_total", F.lag("total").over(w))
    return with_prev.select(
        "quarter",
        "total",
        "previous_total",
        pct(F.col("total") - F.col("previous_total"), F.col("previous_total")).alias("percent_change"),
    )


def account_growth(months: DataFrame, account_type: str) -> DataFrame:
    """Per account name and year of one type: the total against the previous observed year."""
    q = months.where(F.col("account_type") == account_type)
    g = q.groupBy("account_name", "year").agg(F.sum("total").cast(TOTAL).alias("yearly_total"))
    w = Window.partitionBy("account_name").orderBy("year")
    with_prev = g.withColumn("previous_year_total", F.lag("yearly_total").over(w))
    return with_prev.select(
        "account_name",
        "year",
        "yearly_total",
        "previous_year_total",
        pct(F.col("yearly_total") - F.col("previous_year_total"), F.col("previous_year_total")).alias("growth"),
    )


def top_n_accounts(
    months: DataFrame, account_type: str, year: int, n: int = 10, by_category: bool = True
) -> DataFrame:
    """The ``n`` accounts of one type and year with the largest totals.

    Grouped by name and category, or by name alone. Ties at the cut go to the
    name, then category, that sorts first. Planned as a distributed top-k.
    """
    q = months.where((F.col("account_type") == account_type) & (F.col("year") == year))
    if by_category:
        g = q.groupBy("account_name", "account_category").agg(F.sum("total").cast(TOTAL).alias("total"))
        order = [F.col("total").desc(), F.col("account_name").asc(), F.col("account_category").asc()]
    else:
        g = q.groupBy("account_name").agg(F.sum("total").cast(TOTAL).alias("total"))
        order = [F.col("total").desc(), F.col("account_name").asc()]
    return g.orderBy(*order).limit(n)
