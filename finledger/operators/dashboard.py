"""Dashboard datasets: filtered, ordered views and the headline figures.

A year of 0 or an empty account type means no filter. Filters apply after the
view is computed, so a trend's January still compares with December. Where the
dashboard shows an exact zero percent as blank, ``zero_as_null`` does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions.money import TOTAL
from finledger.operators import views
from finledger.operators.ranking import row_number_lazily


def _filtered(df: DataFrame, year_col: str, year: int = 0, account_type: str = "") -> DataFrame:
    if year:
        df = df.where(F.col(year_col) == year)
    if account_type:
        df = df.where(F.col("account_type") == account_type)
    return df


def _zero_as_null(col: str) -> F.Column:
    return F.when(F.col(col) != 0, F.col(col)).alias(col)


def _with_zero_as_null(df: DataFrame, col: str, enabled: bool) -> DataFrame:
    if not enabled:
        return df
    return df.select(*[_zero_as_null(c) if c == col else F.col(c) for c in df.columns])


def monthly_summary_report(months: DataFrame, year: int = 0, account_type: str = "") -> DataFrame:
    """The monthly summary, filtered, newest month first."""
    df = _filtered(views.monthly_summary(months), "year", year, account_type)
    return df.orderBy(F.col("year").desc(), F.col("month").desc(), F.col("account_type").asc())


def category_performance_report(months: DataFrame, account_type: str = "") -> DataFrame:
    """Category performance of one type (empty: all), largest total first."""
    df = _filtered(views.category_performance(months), "year", 0, account_type)
    return df.orderBy(F.col("total_amount").desc())


def profit_loss_report(months: DataFrame, year: int = 0, zero_as_null: bool = True) -> DataFrame:
    """Quarterly profit and loss, newest quarter first."""
    df = _filtered(views.profit_loss(months), "year", year)
    df = _with_zero_as_null(df, "profit_margin_percent", zero_as_null)
    return df.orderBy(F.col("year").desc(), F.col("quarter").desc())


def yoy_growth_report(months: DataFrame, year: int = 0, zero_as_null: bool = True) -> DataFrame:
    """Year-over-year growth, newest year first, then largest growth with NULLs last."""
    df = _filtered(views.yoy_growth(months), "current_year", year)
    df = _with_zero_as_null(df, "growth_percent", zero_as_null)
    return df.orderBy(F.col("current_year").desc(), F.col("growth_percent").desc_nulls_last())


def top_accounts_report(
    months: DataFrame, account_type: str = "", year: int = 0, period: str = "yearly", limit: int = 10
) -> DataFrame:
    """Top accounts per type and period (yearly, anything else quarterly), by year then total.

    Ranks come from the view, computed over all accounts before the filters.
    """
    if period == "yearly":
        df, rank = views.top_accounts_yearly(months, number=row_number_lazily), "rank_in_type_year"
    else:
        df, rank = views.top_accounts_quarterly(months, number=row_number_lazily), "rank_in_quarter"
    df = _filtered(df, "year", year, account_type).where(F.col(rank) <= limit)
    return df.orderBy(F.col("year").desc(), F.col("total_amount").desc())


def trend_report(months: DataFrame, year: int = 0, account_type: str = "", zero_as_null: bool = True) -> DataFrame:
    """Monthly trend, filtered after the change is computed, newest month first."""
    df = _filtered(views.trend_analysis(months), "year", year, account_type)
    df = _with_zero_as_null(df, "mom_change_percent", zero_as_null)
    return df.orderBy(F.col("year").desc(), F.col("month").desc(), F.col("account_type").asc())


def _latest_year(months: DataFrame) -> F.Column:
    return months.select(F.max("year")).scalar()


def dashboard_overview(months: DataFrame) -> DataFrame:
    """Four datasets tagged by name, each row's columns as one JSON text.

    ``profit_loss`` and ``trends`` are the latest year's; ``top_expenses`` and
    ``top_revenue`` are the top five accounts of every year.
    """
    latest = _latest_year(months)

    def tagged(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("payload"))

    pl = _with_zero_as_null(views.profit_loss(months), "profit_margin_percent", True).where(F.col("year") == latest)
    trends = _with_zero_as_null(views.trend_analysis(months), "mom_change_percent", True).where(F.col("year") == latest)
    ranked = views.top_accounts_yearly(months, number=row_number_lazily).where(F.col("rank_in_type_year") <= 5)
    return (
        tagged("profit_loss", pl)
        .unionByName(tagged("trends", trends))
        .unionByName(tagged("top_expenses", ranked.where(F.col("account_type") == "expense")))
        .unionByName(tagged("top_revenue", ranked.where(F.col("account_type") == "revenue")))
    )


def dashboard_kpis(months: DataFrame) -> DataFrame:
    """All-time revenue, net profit and expenses (COGS excluded), and the latest quarter's margin."""
    pl = views.profit_loss(months)
    zero = F.lit(0).cast(TOTAL)
    return pl.agg(
        F.coalesce(F.sum("revenue").cast(TOTAL), zero).alias("total_revenue"),
        F.coalesce(F.sum("net_profit").cast(TOTAL), zero).alias("total_net_profit"),
        F.coalesce(F.sum("expenses").cast(TOTAL), zero).alias("total_expenses"),
        F.coalesce(
            F.max_by(F.col("profit_margin_percent"), F.struct("year", "quarter")), zero
        ).alias("latest_margin"),
    )


def expense_category_share(months: DataFrame, n: int = 6) -> DataFrame:
    """Whole-percent share of all expenses for the ``n`` categories with the largest quarter.

    share = floor(category total / all expense categories' total * 100 + 0.5).
    Categories are ordered by their largest single quarterly total, which is
    the order in which they first appear in quarter rows sorted by total.
    """
    perf = views.category_performance(months).where(F.col("account_type") == "expense")
    cats = perf.groupBy("account_category").agg(
        F.sum("total_amount").cast(TOTAL).alias("category_total"),
        F.max("total_amount").alias("best_quarter"),
    )
    everything = Window.partitionBy()
    with_grand = cats.withColumn("grand_total", F.sum("category_total").over(everything).cast(TOTAL))
    ranked = with_grand.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("best_quarter").desc(), F.col("account_category").asc())),
    ).where(F.col("rank") <= n)
    # floor(x / g * 100 + 0.5) = floor((200 x + g) / (2 g)) for g > 0, in exact integers.
    num = (F.col("category_total") * 200 + F.col("grand_total")) * 100
    den = F.col("grand_total") * 200
    num_i, den_i = num.cast("decimal(38,0)"), F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    signed_num = F.when(den_i < 0, -num_i).otherwise(num_i)
    abs_den = F.abs(den_i)
    share = ((signed_num - F.pmod(signed_num, abs_den)) / abs_den).cast("int")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "account_category",
        F.substring("account_category", 1, 25).alias("label"),
        share.alias("share"),
    )


def latest_revenue_trend(months: DataFrame) -> DataFrame:
    """The latest revenue year's monthly revenue, at most twelve months, ascending."""
    revenue = months.where(F.col("account_type") == "revenue")
    latest = revenue.select(F.max("year")).scalar()
    trend = views.trend_analysis(months).where((F.col("account_type") == "revenue") & (F.col("year") == latest))
    newest = trend.orderBy(F.col("year").desc(), F.col("month").desc()).limit(12)
    return newest.orderBy("year", "month").select("year_month", "month_total")


def latest_top_accounts(months: DataFrame, n: int = 5) -> DataFrame:
    """The latest year's top expense and revenue accounts, names over 20 characters cut with '...'."""
    latest = _latest_year(months)
    ranked = views.top_accounts_yearly(months, number=row_number_lazily).where(
        (F.col("year") == latest)
        & (F.col("rank_in_type_year") <= n)
        & F.col("account_type").isin("expense", "revenue")
    )
    label = F.when(
        F.length("account_name") > 20, F.concat(F.substring("account_name", 1, 20), F.lit("..."))
    ).otherwise(F.col("account_name"))
    return ranked.select(
        "account_type", "rank_in_type_year", "account_name", label.alias("label"), "total_amount"
    ).orderBy("account_type", "rank_in_type_year")


def profit_loss_series(months: DataFrame) -> DataFrame:
    """Period, revenue, expenses and net profit per quarter for the chart, newest first."""
    return (
        views.profit_loss(months)
        .select(F.col("year_quarter").alias("period"), "revenue", "expenses", "net_profit")
        .orderBy(F.col("period").desc())
    )
