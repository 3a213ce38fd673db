"""Patterns in the ledger over time: unusual lines, sparse accounts and a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions.dates import year_month_label
from finledger.functions.money import TOTAL

#: Share of all lines that the months up to the ledger's end hold; later ones are stray dates.
LEDGER_SHARE = 0.999
#: A calendar month has a season if it differs from its year by more than so many standard errors.
CLEAR_ERRORS = 2


def flag_outlier_lines(accepted: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Lines whose amount is more than ``deviations`` standard deviations from the mean of their account and currency.

    ``accepted`` are accepted lines with their account id. Lines that repeat a line id
    count once. ``score`` is the distance in standard deviations, negative below the
    mean. Only an account's sums meet its lines, so a large account stays spread out.
    """
    lines = accepted.select("line_id", "account_id", "currency", "period_start", "amount").distinct()
    amount = F.col("amount").cast("double")
    groups = lines.groupBy("account_id", "currency").agg(F.avg(amount).alias("group_mean"), F.stddev_pop(amount).alias("deviation"))
    scored = lines.join(groups.where("deviation > 0"), ["account_id", "currency"])
    scored = scored.withColumn("score", (amount - F.col("group_mean")) / F.col("deviation"))
    return scored.where(F.abs("score") > deviations).select("line_id", "account_id", "currency", "period_start", "amount", "group_mean", "score")


def _month_index(year: str = "year", month: str = "month") -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def _month_label(index: Column) -> Column:
    return year_month_label(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def account_gaps(months: DataFrame) -> DataFrame:
    """Per account its first and last month, how many months between them have lines, and the longest run without.

    ``months`` is the monthly ledger (:func:`finledger.plans.ledger.account_months`).
    """
    active = F.array_sort(F.collect_set(_month_index())).alias("active")
    accounts = months.groupBy("account_id", "account_name", "account_type").agg(active)
    gaps = F.transform("active", lambda month, i: F.coalesce(month - F.get("active", i - 1) - 1, F.lit(0)))
    first, last = F.element_at("active", 1), F.element_at("active", -1)
    return accounts.select(
        "account_id",
        "account_name",
        "account_type",
        _month_label(first).alias("first_month"),
        _month_label(last).alias("last_month"),
        F.size("active").alias("active_months"),
        (last - first + 1 - F.size("active")).cast("int").alias("missing_months"),
        F.array_max(gaps).cast("int").alias("longest_gap"),
    )


def ledger_end(months: DataFrame) -> int | None:
    """The last month of the ledger, as year * 12 + month - 1, without stray later dates; NULL if it is empty."""
    end = months.agg(F.percentile(_month_index(), F.lit(LEDGER_SHARE), F.col("lines"))).first()[0]
    return None if end is None else int(end)


def _seasonal(series: DataFrame, end: int) -> DataFrame:
    """Totals of the 12 months after ``end``, from what ``series`` (every month, ``total`` as double) has up to it.

    The level is the median month of the last year, which single large bookings don't
    move. Each calendar month adds how far it usually lies from the mean of the year
    around it, as far as that is clear from the spread over the years.
    """
    known = series.where(F.col("at") <= end)
    around = Window.partitionBy("account_type").orderBy("at").rowsBetween(-6, 5)
    apart = known.select("account_type", "at", (F.col("total") - F.avg("total").over(around)).alias("apart"), F.count("total").over(around).alias("months"))
    usual = apart.where("months = 12").groupBy("account_type", (F.col("at") % 12).alias("month_of_year")).agg(
        F.avg("apart").alias("mean"), (F.var_samp("apart") / F.count("*")).alias("error")
    )
    clear = F.greatest(F.lit(0.0), 1 - CLEAR_ERRORS**2 * F.col("error") / F.nullif(F.col("mean") ** 2, F.lit(0.0)))
    usual = usual.select("account_type", "month_of_year", (F.col("mean") * F.when(F.col("error").isNotNull(), clear)).alias("usual"))
    level = known.where(F.col("at") > end - 12).groupBy("account_type").agg(F.median("total").alias("level"))
    ahead = level.withColumn("at", F.explode(F.sequence(F.lit(end + 1), F.lit(end + 12)))).withColumn("month_of_year", F.col("at") % 12)
    found = ahead.join(usual, ["account_type", "month_of_year"], "left")
    return found.select("account_type", "at", (F.col("level") + F.coalesce("usual", F.lit(0.0))).alias("forecast"))


def forecast_monthly_totals(months: DataFrame) -> DataFrame:
    """Each account type's monthly totals for the year after the ledger ends, and how well such forecasts did.

    ``mean_error`` is the mean distance from the true totals when the last year is
    forecast from the years before it; ``repeat_error`` is that of taking the same month
    of the year before instead. Months without lines count as 0.
    """
    end = ledger_end(months) or 0
    at = _month_index()
    totals = months.where(at <= end).groupBy("account_type", at.alias("at")).agg(F.sum("total").cast("double").alias("total"))
    spans = totals.groupBy("account_type").agg(F.min("at").alias("first"))
    every = spans.select("account_type", F.explode(F.sequence("first", F.lit(end))).alias("at"))
    series = every.join(totals, ["account_type", "at"], "left").fillna(0.0, ["total"])

    before = series.select("account_type", (F.col("at") + 12).alias("at"), F.col("total").alias("year_before"))
    held_out = series.where(F.col("at") > end - 12).join(_seasonal(series, end - 12), ["account_type", "at"], "left").join(before, ["account_type", "at"], "left")
    errors = held_out.groupBy("account_type").agg(
        F.avg(F.abs(F.col("total") - F.col("forecast"))).cast(TOTAL).alias("mean_error"),
        F.avg(F.abs(F.col("total") - F.col("year_before"))).cast(TOTAL).alias("repeat_error"),
    )
    return _seasonal(series, end).join(errors, "account_type").select(
        "account_type",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        _month_label(F.col("at")).alias("year_month"),
        F.col("forecast").cast(TOTAL).alias("forecast"),
        "mean_error",
        "repeat_error",
    )
