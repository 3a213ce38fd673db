"""The ledger every report reads.

The ledger is the accepted, normalised lines, where each line takes its
account's name, type, category and parent from the account's first line (the
lowest ``line_id``) and its year, quarter and month from ``period_start``.

Reports never need single lines: every measure they show (sum, count, min,
max, distinct accounts) decomposes over account and month. So the raw lines
are aggregated once to one row per account and month, with the account's
attribute spellings as grouping keys and only the first ``line_id`` as a
buffer. That aggregation hashes and combines map-side, so even an account that
holds a large share of all lines shrinks to a few rows per month and map task
before the shuffle; account ids are hashed per combined group, not per line.
The first-line attributes and the monthly measures are both
derived from that aggregate, so the lines are scanned once. All later joins and
windows run on the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.functions.dates import (
    month_name_of,
    quarter_of_month,
    year_month_label,
    year_quarter_label,
)
from finledger.functions.ids import account_id_of
from finledger.functions.money import TOTAL
from finledger.operators.categories import category_of, ordered_rules
from finledger.operators.normalize import accepted_lines, stage_lines
from finledger.plans.joins import size_checked_join

ACCOUNT_ATTRS = ("account_name", "account_type", "parent_account", "source_system", "source_account_id")

# What reports show of an account. Ids in the source system are nearly unique per
# line, so the monthly ledger leaves them out and combines well before the shuffle.
MONTH_ATTRS = ("account_name", "account_type", "parent_account", "source_system")

ACCOUNT_COLUMNS = (
    "account_id",
    "account_name",
    "account_type",
    "account_category",
    "parent_account",
    "source_system",
    "source_account_id",
)

MONTH_COLUMNS = ACCOUNT_COLUMNS[:-1] + (
    "year",
    "quarter",
    "month",
    "lines",
    "total",
    "min_amount",
    "max_amount",
)


def _attribute_groups(
    staged: DataFrame, by: tuple[str, ...] = (), attrs: tuple[str, ...] = ACCOUNT_ATTRS
) -> DataFrame:
    """Accepted lines combined per attribute spelling and month; the account id is hashed per group.

    ``staged`` are staged lines with their ``status`` (NULL when accepted).
    Acceptance is a condition inside the aggregates rather than a filter, so
    each line's dates and status are computed once (a filter would be pushed
    below the projection and evaluate them twice); groups without accepted
    lines are dropped afterwards. The account id depends only on source, type
    and name, which are grouping keys, so hashing after the map-side combine
    gives the same ids while hashing each spelling and month once.
    """
    ok = F.col("status").isNull()
    dated = (
        staged.drop("account_id")
        .withColumn("year", F.year("period_start"))
        .withColumn("month", F.month("period_start"))
    )
    groups = dated.groupBy(*by, "year", "month", *attrs).agg(
        F.count_if(ok).alias("lines"),
        F.sum(F.when(ok, F.col("amount"))).alias("total"),
        F.min(F.when(ok, F.col("amount"))).alias("min_amount"),
        F.max(F.when(ok, F.col("amount"))).alias("max_amount"),
        F.min(F.when(ok, F.col("line_id"))).alias("first_line_id"),
    ).where(F.col("lines") > 0)
    account_id = F.coalesce(
        account_id_of(F.col("source_system"), F.col("account_type"), F.col("account_name")), F.lit("")
    )
    return groups.withColumn("account_id", account_id)


def _categorized(df: DataFrame, rules: DataFrame | None) -> DataFrame:
    if rules is None:
        return df.withColumn("account_category", F.lit(None).cast("string"))
    rule_list = ordered_rules(rules)
    return df.withColumn("account_category", category_of(rule_list))


def _first_attributes(groups: DataFrame, rules: DataFrame) -> DataFrame:
    """Per account id, the attributes of its first line and their category."""
    first = groups.groupBy("account_id").agg(
        F.min_by(F.struct(*ACCOUNT_ATTRS), F.col("first_line_id")).alias("a"),
        F.min("first_line_id").alias("first_line_id"),
    )
    attrs = first.select("account_id", "first_line_id", *[F.col(f"a.{c}").alias(c) for c in ACCOUNT_ATTRS])
    return _categorized(attrs, rules)


def staged_accounts(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per account id of stored staged lines, with its first line's attributes and category.

    Ids in the source system are nearly unique per line, so the first line of each
    account is found by its id alone; only these lines are then read in full.
    """
    accepted = staged.where(F.col("status").isNull())
    firsts = accepted.groupBy(F.col("account_id").alias("first_of")).agg(F.min("line_id").alias("first_line_id"))
    is_first = (F.col("account_id") == F.col("first_of")) & F.col("line_id").eqNullSafe(F.col("first_line_id"))
    found = accepted.join(firsts, is_first).select("account_id", "first_line_id", F.struct(*ACCOUNT_ATTRS).alias("a"))
    one = found.groupBy("account_id", "first_line_id").agg(F.min("a").alias("a"))  # a line may be repeated
    return _categorized(one.select("account_id", "first_line_id", "a.*"), rules).select(*ACCOUNT_COLUMNS, "first_line_id")


def ledger_accounts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per account id of the ledger, with its first line's attributes and category."""
    return _first_attributes(_attribute_groups(stage_lines(lines)), rules).select(*ACCOUNT_COLUMNS, "first_line_id")


def account_months(lines: DataFrame, rules: DataFrame | None, by: tuple[str, ...] = ()) -> DataFrame:
    """The ledger aggregated to one row per account and month of ``period_start``.

    ``by`` names extra line columns (such as ``currency`` or a company id) to
    keep apart; the monthly rows are then per account, month and those
    columns, while each account still takes its first line's attributes. Without
    ``rules`` accounts have no category.

    Columns: the account (id, first-line name, type, category, parent, source),
    ``year, quarter, month``, ``lines`` (line count), ``total`` (sum),
    ``min_amount`` and ``max_amount``.

    Spellings are combined to one row per account and month, each with its own
    first line. Only those months then meet per account, to take the attributes
    of the earliest first line, so no task holds an account's lines.
    """
    by = tuple(by)
    staged = stage_lines(lines, keep=tuple(c for c in by if c != "currency"))
    monthly = _attribute_groups(staged, by, MONTH_ATTRS).groupBy("account_id", *by, "year", "month").agg(
        F.min_by(F.struct(*MONTH_ATTRS), F.col("first_line_id")).alias("attrs"),
        F.min("first_line_id").alias("first_line_id"),
        F.sum("lines").alias("lines"),
        F.sum("total").cast(TOTAL).alias("total"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    )
    figures = (*by, "year", "month", "lines", "total", "min_amount", "max_amount")
    accounts = monthly.groupBy("account_id").agg(
        F.min_by("attrs", "first_line_id").alias("a"), F.collect_list(F.struct(*figures)).alias("months")
    )
    flat = _categorized(accounts.select("account_id", "a.*", "months"), rules).select(
        "account_id", *MONTH_ATTRS, "account_category", F.inline("months")
    )
    return flat.withColumn("quarter", quarter_of_month(F.col("month"))).select(*by, *MONTH_COLUMNS)


def account_months_from_star(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """The same monthly ledger over a loaded star schema (facts and the account dimension).

    Facts are aggregated per account key and month before the join, so the
    dimension only meets the aggregate.
    """
    measures = facts.groupBy("account_key", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(TOTAL).alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    dims = accounts.select(
        "account_key",
        "account_id",
        "account_name",
        "account_type",
        "account_category",
        F.col("parent_account_name").alias("parent_account"),
        "source_system",
    )
    return (
        measures.join(dims, "account_key")
        .withColumn("quarter", quarter_of_month(F.col("month")))
        .select(*MONTH_COLUMNS)
    )


def ledger_line_rows(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """The ledger at line level: every accepted line with its account's first-line attributes.

    Columns: ``line_id, account_id, account_name, account_type, account_category,
    parent_account, source_system`` (the line's own), ``source_account_id,
    source_record_id, period_start, period_end, amount, currency, year, quarter,
    month``.
    """
    accepted = accepted_lines(lines)
    firsts = _first_attributes(_attribute_groups(stage_lines(lines)), rules).select(
        "account_id",
        "account_name",
        "account_type",
        "account_category",
        "parent_account",
    )
    own = accepted.select(
        "line_id",
        "account_id",
        "source_system",
        "source_account_id",
        "source_record_id",
        "period_start",
        "period_end",
        "amount",
        "currency",
    )
    joined = size_checked_join(own, firsts, "account_id")
    return (
        joined.withColumn("year", F.year("period_start"))
        .withColumn("month", F.month("period_start"))
        .withColumn("quarter", F.quarter("period_start"))
    )


def with_period_labels(df: DataFrame) -> DataFrame:
    """Add ``year_quarter``, ``year_month`` and ``month_name`` from year, quarter and month."""
    return (
        df.withColumn("year_quarter", year_quarter_label(F.col("year"), F.col("quarter")))
        .withColumn("year_month", year_month_label(F.col("year"), F.col("month")))
        .withColumn("month_name", month_name_of(F.col("month")))
    )
