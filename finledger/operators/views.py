"""The analytical views of the ledger.

Each view takes the monthly ledger (see :func:`finledger.plans.ledger.account_months`)
and returns a lazy DataFrame. Views do not sort; the reports built on them do.
Windows always run on aggregated rows, never on lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions.dates import month_name_of, year_month_label, year_quarter_label
from finledger.functions.money import TOTAL, exact_avg, pct
from finledger.operators.ranking import row_number_within


def _typed_sum(account_type: str) -> F.Column:
    return F.sum(F.when(F.col("account_type") == account_type, F.col("total")).otherwise(F.lit(0))).cast(TOTAL)


def monthly_summary(months: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per month and account type: distinct accounts, total, mean, min and max line amount.

    ``by`` names extra grouping columns of the monthly ledger (see
    :func:`finledger.plans.ledger.account_months`); the same holds for the
    other views that take it.
    """
    by = tuple(by)
    g = months.groupBy(*by, "year", "quarter", "month", "account_type").agg(
        F.count_distinct("account_id").alias("account_count"),
        F.sum("total").cast(TOTAL).alias("total_amount"),
        F.sum("lines").alias("n"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    )
    return g.select(
        *by,
        "year",
        "quarter",
        "month",
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
        year_quarter_label(F.col("year"), F.col("quarter")).alias("year_quarter"),
        month_name_of(F.col("month")).alias("month_name"),
        "account_type",
        "account_count",
        "total_amount",
        exact_avg(F.col("total_amount"), F.col("n")).alias("avg_amount"),
        "min_amount",
        "max_amount",
    )


def category_performance(months: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per category, account type and quarter: accounts, lines, total, mean, min and max."""
    by = tuple(by)
    g = (
        months.where(F.col("account_category").isNotNull())
        .groupBy(*by, "account_category", "account_type", "year", "quarter")
        .agg(
            F.count_distinct("account_id").alias("account_count"),
            F.sum("lines").alias("transaction_count"),
            F.sum("total").cast(TOTAL).alias("total_amount"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )
    return g.select(
        *by,
        "account_category",
        "account_type",
        "year",
        "quarter",
        year_quarter_label(F.col("year"), F.col("quarter")).alias("year_quarter"),
        "account_count",
        "transaction_count",
        "total_amount",
        exact_avg(F.col("total_amount"), F.col("transaction_count")).alias("avg_amount"),
        "min_amount",
        "max_amount",
    )


def profit_loss(months: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per quarter: revenue, COGS, expenses, gross and net profit and net margin.

    Type ``other`` is left out of every measure.
    """
    by = tuple(by)
    g = months.groupBy(*by, "year", "quarter").agg(
        _typed_sum("revenue").alias("revenue"),
        _typed_sum("cogs").alias("cogs"),
        _typed_sum("expense").alias("expenses"),
    )
    gross = (F.col("revenue") - F.col("cogs")).cast(TOTAL)
    net = (F.col("revenue") - F.col("cogs") - F.col("expenses")).cast(TOTAL)
    return g.select(
        *by,
        "year",
        "quarter",
        year_quarter_label(F.col("year"), F.col("quarter")).alias("year_quarter"),
        "revenue",
        "cogs",
        "expenses",
        gross.alias("gross_profit"),
        net.alias("net_profit"),
        pct(net, F.col("revenue")).alias("profit_margin_percent"),
    )


def yoy_growth(months: DataFrame) -> DataFrame:
    """Each category and type's yearly total against exactly the year before.

    The earliest year of the whole ledger has no row. Without a prior year,
    ``previous_amount`` and the percent are NULL and growth is the whole amount.
    """
    yearly = months.groupBy("account_category", "account_type", "year").agg(
        F.sum("total").cast(TOTAL).alias("current_amount")
    )
    prior = yearly.select(
        F.col("account_category").alias("p_category"),
        F.col("account_type").alias("p_type"),
        (F.col("year") + 1).alias("p_year"),
        F.col("current_amount").alias("previous_amount"),
    )
    first_year = months.select(F.min("year")).scalar()
    joined = yearly.join(
        prior,
        (yearly["account_category"].eqNullSafe(prior["p_category"]))
        & (yearly["account_type"] == prior["p_type"])
        & (yearly["year"] == prior["p_year"]),
        "left",
    ).where(F.col("year") != first_year)
    growth = F.coalesce(F.col("current_amount") - F.col("previous_amount"), F.col("current_amount"))
    return joined.select(
        "account_category",
        "account_type",
        F.col("year").alias("current_year"),
        "current_amount",
        "previous_amount",
        growth.cast(TOTAL).alias("absolute_growth"),
        pct(F.col("current_amount") - F.col("previous_amount"), F.col("previous_amount")).alias("growth_percent"),
    )


def _account_totals(months: DataFrame, keys: list[str]) -> DataFrame:
    return months.groupBy(*keys).agg(
        F.sum("lines").alias("transaction_count"),
        F.sum("total").cast(TOTAL).alias("total_amount"),
    )


def _rank_order() -> list[F.Column]:
    return [F.col("total_amount").desc(), F.col("account_name").asc(), F.col("account_category").asc()]


def top_accounts_yearly(months: DataFrame, number=row_number_within) -> DataFrame:
    """Accounts by name, type, category and year, ranked within type and year by total.

    Accounts of different sources with one name merge. Ties rank by name, then
    category. By default the ranking never gathers a type and year into one task;
    ``number`` is one of the functions in :mod:`finledger.operators.ranking`.
    """
    g = _account_totals(months, ["account_name", "account_type", "account_category", "year"])
    ranked = number(g, ["account_type", "year"], _rank_order(), "rank_in_type_year")
    return ranked.select(
        "account_name",
        "account_type",
        "account_category",
        "year",
        "transaction_count",
        "total_amount",
        exact_avg(F.col("total_amount"), F.col("transaction_count")).alias("avg_amount"),
        "rank_in_type_year",
    )


def top_accounts_quarterly(months: DataFrame, number=row_number_within) -> DataFrame:
    """As :func:`top_accounts_yearly`, per quarter; ranked within type and quarter."""
    g = _account_totals(months, ["account_name", "account_type", "account_category", "year", "quarter"])
    g = g.withColumn("year_quarter", year_quarter_label(F.col("year"), F.col("quarter")))
    ranked = number(g, ["account_type", "year_quarter"], _rank_order(), "rank_in_quarter")
    return ranked.select(
        "account_name",
        "account_type",
        "account_category",
        "year",
        "quarter",
        "year_quarter",
        "transaction_count",
        "total_amount",
        exact_avg(F.col("total_amount"), F.col("transaction_count")).alias("avg_amount"),
        "rank_in_quarter",
    )


def trend_analysis(months: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each account type's monthly total against its previous observed month.

    Gaps are skipped, so March follows January when February has no lines. The
    percent keeps the sign of the previous total.
    """
    by = tuple(by)
    g = months.groupBy(*by, "account_type", "year", "month").agg(F.sum("total").cast(TOTAL).alias("month_total"))
    w = Window.partitionBy(*by, "account_type").orderBy("year", "month")
    prev = F.lag("month_total").over(w)
    with_prev = g.withColumn("prev_month_total", prev)
    change = (F.col("month_total") - F.col("prev_month_total")).cast(TOTAL)
    return with_prev.select(
        *by,
        "account_type",
        "year",
        "month",
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
        "month_total",
        "prev_month_total",
        change.alias("mom_change"),
        pct(change, F.col("prev_month_total")).alias("mom_change_percent"),
    )
