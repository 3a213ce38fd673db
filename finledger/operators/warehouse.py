"""The star schema: calendar, account and source dimensions, facts and checks.

Dimensions are upserted, never rebuilt: an account keeps its key for ever and
takes the latest attributes (type 1); new accounts and sources get keys above
every key in use. Facts copy the year, quarter and month of their period start,
so reports never join the calendar.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.functions.dates import month_name_of, year_month_label, year_quarter_label
from finledger.operators.keys import dense_keys
from finledger.plans.joins import size_checked_join

ACCOUNT_DIM_COLUMNS = (
    "account_key",
    "account_id",
    "account_name",
    "account_type",
    "account_category",
    "parent_account_name",
    "is_parent",
    "source_system",
    "source_account_id",
)

FACT_COLUMNS = (
    "fact_key",
    "account_key",
    "period_start_key",
    "period_end_key",
    "source_key",
    "amount",
    "currency",
    "year",
    "quarter",
    "month",
    "year_quarter",
    "source_record_id",
)

# Column length limits of the star schema.
LENGTH_LIMITS = {
    "dim_account": {
        "account_name": 500,
        "account_type": 100,
        "account_category": 200,
        "parent_account_name": 500,
    },
    "fact_financials": {"currency": 10, "source_record_id": 255},
}


def date_key(col: F.Column) -> F.Column:
    """``yyyyMMdd`` as an int."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


# The calendar always covers at least these days; the data can widen it.
CALENDAR_START, CALENDAR_END = dt.date(2020, 1, 1), dt.date(2026, 12, 31)


def build_calendar(spark: SparkSession, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END, existing: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; rows of ``existing`` stay as they are."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("date"))
    calendar = days.select(
        date_key(F.col("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name_of(F.month("date")).alias("month_name"),
        year_quarter_label(F.year("date"), F.quarter("date")).alias("year_quarter"),
        year_month_label(F.year("date"), F.month("date")).alias("year_month"),
    )
    if existing is None:
        return calendar
    return existing.unionByName(calendar.join(existing.select("date"), "date", "left_anti"))


def extended_calendar(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The calendar for normalised lines: no gaps between its first and last day, and every period date has a row.

    ``existing`` is a calendar to extend; its rows stay as they are.
    """
    ends = [F.min("period_start"), F.min("period_end"), F.max("period_start"), F.max("period_end")]
    found = list(lines.agg(*ends).first()) + [CALENDAR_START, CALENDAR_END]
    if existing is not None:
        found += existing.agg(F.min("date"), F.max("date")).first()
    days = [d for d in found if d is not None]
    return build_calendar(lines.sparkSession, min(days), max(days), existing)


def upsert_accounts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Type-1 upsert of first-line accounts into the account dimension.

    ``incoming`` has one row per account id: ``account_id, account_name,
    account_type, account_category, parent_account, source_system,
    source_account_id``. A known id keeps its key, source and source account id
    and takes the incoming name, type, category and parent; unknown ids get new
    keys above the largest key in use; ids only in ``existing`` stay unchanged.
    ``created_at`` and ``updated_at`` are kept when ``existing`` has them.
    """
    has_times = "created_at" in existing.columns
    now = F.localtimestamp()
    old = existing.select(
        *ACCOUNT_DIM_COLUMNS, *([F.col("created_at"), F.col("updated_at")] if has_times else [])
    ).alias("o")
    new = incoming.select(
        "account_id",
        "account_name",
        "account_type",
        "account_category",
        F.col("parent_account").alias("parent_account_name"),
        "source_system",
        "source_account_id",
    ).alias("n")
    both = old.join(new, F.col("o.account_id") == F.col("n.account_id"), "full_outer")
    in_new = F.col("n.account_id").isNotNull()
    merged = both.select(
        F.col("o.account_key").alias("account_key"),
        F.coalesce(F.col("o.account_id"), F.col("n.account_id")).alias("account_id"),
        *[
            F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
            for c in ("account_name", "account_type", "account_category", "parent_account_name")
        ],
        F.when(in_new, F.lit(False)).otherwise(F.col("o.is_parent")).alias("is_parent"),
        F.when(F.col("o.account_id").isNotNull(), F.col("o.source_system"))
        .otherwise(F.col("n.source_system"))
        .alias("source_system"),
        F.when(F.col("o.account_id").isNotNull(), F.col("o.source_account_id"))
        .otherwise(F.col("n.source_account_id"))
        .alias("source_account_id"),
        (F.coalesce(F.col("o.created_at"), now) if has_times else now).alias("created_at"),
        F.when(in_new, now).otherwise(F.col("o.updated_at") if has_times else now).alias("updated_at"),
    )
    known = merged.where(F.col("account_key").isNotNull())
    fresh = merged.where(F.col("account_key").isNull()).drop("account_key")
    top = existing.select(F.coalesce(F.max("account_key"), F.lit(0))).scalar()
    numbered = dense_keys(fresh, "account_id", "account_key", top)
    return known.unionByName(numbered.select(*known.columns))


def upsert_sources(existing: DataFrame, source_names: DataFrame) -> DataFrame:
    """Add unseen source names (exact match), keyed above the largest key, described as ``<Title> Data Source``."""
    names = source_names.select(F.col("source_system").alias("source_name")).distinct()
    fresh = names.join(existing.select("source_name"), "source_name", "left_anti")
    top = existing.select(F.coalesce(F.max("source_key"), F.lit(0))).scalar()
    numbered = dense_keys(fresh, "source_name", "source_key", top)
    described = numbered.select(
        F.col("source_key").cast("int").alias("source_key"),
        "source_name",
        F.concat(
            F.upper(F.substring("source_name", 1, 1)),
            F.lower(F.expr("substring(source_name, 2)")),
            F.lit(" Data Source"),
        ).alias("source_description"),
    )
    return existing.select("source_key", "source_name", "source_description").unionByName(described)


def build_facts(
    lines: DataFrame,
    accounts: DataFrame,
    sources: DataFrame,
    fact_key: Column | None = None,
    count_dimensions: bool = True,
) -> DataFrame:
    """One fact per normalised line, with account, source and date keys.

    ``fact_key`` is unique per row, repeats of a line included; by default it is made
    up here. Lines whose dates lie outside any calendar still load.
    With ``count_dimensions`` the dimension sides are computed, counted and
    broadcast when small enough; pass False when they are read from files,
    whose sizes the planner already checks against its broadcast threshold.
    """
    account_keys = accounts.select("account_id", "account_key")
    source_keys = sources.select(F.col("source_name").alias("source_system"), "source_key")
    join = size_checked_join if count_dimensions else (lambda big, small, on: big.join(small, on))
    keyed = join(lines, account_keys, "account_id")
    keyed = join(keyed, source_keys, "source_system")
    return keyed.select(
        (F.monotonically_increasing_id() + 1 if fact_key is None else fact_key).cast("bigint").alias("fact_key"),
        "account_key",
        date_key(F.col("period_start")).alias("period_start_key"),
        date_key(F.col("period_end")).alias("period_end_key"),
        F.col("source_key").cast("int").alias("source_key"),
        "amount",
        "currency",
        F.year("period_start").alias("year"),
        F.quarter("period_start").alias("quarter"),
        F.month("period_start").alias("month"),
        year_quarter_label(F.year("period_start"), F.quarter("period_start")).alias("year_quarter"),
        "source_record_id",
    )


def _row_violations(df: DataFrame, table: str, rules: list[tuple[str, str, F.Column, F.Column]]) -> DataFrame:
    """Every rule a row breaks, from one pass over ``df``: (column, rule, condition, key)."""
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"), key.cast("string").alias("key")))
            for col, rule, cond, key in rules
        ]
    )
    return (
        df.select(F.explode(F.filter(hits, lambda v: v.isNotNull())).alias("v"))
        .select(F.lit(table).alias("table"), "v.column", "v.rule", "v.key")
    )


def _repeats(df: DataFrame, table: str, col: str) -> DataFrame:
    dupes = df.groupBy(col).count().where(F.col("count") > 1)
    return dupes.select(
        F.lit(table).alias("table"), F.lit(col).alias("column"), F.lit("unique").alias("rule"), F.col(col).cast("string").alias("key")
    )


def check_integrity(facts: DataFrame, accounts: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows of a star schema that break a foreign key, uniqueness, not-null or length rule.

    One row per (table, column, rule, key): for a foreign key the dangling key;
    for uniqueness the repeated value; for not-null and length the row's key
    (``account_id`` or ``fact_key``). Each table is read once for its row rules;
    the foreign keys are one left join of the facts with the dimensions' key
    sets, which are broadcast when their counted size allows.
    """
    account_keys = accounts.select("account_key").distinct().withColumn("_has_account", F.lit(True))
    source_keys = sources.select("source_key").distinct().withColumn("_has_source", F.lit(True))
    checked = size_checked_join(facts, account_keys, "account_key", "left")
    checked = size_checked_join(checked, source_keys, "source_key", "left")
    fact_key = F.col("fact_key")
    fact_rules = [
        ("account_key", "fk", F.col("_has_account").isNull(), F.col("account_key")),
        ("source_key", "fk", F.col("_has_source").isNull(), F.col("source_key")),
        ("amount", "not_null", F.col("amount").isNull(), fact_key),
        ("currency", "not_null", F.col("currency").isNull(), fact_key),
    ] + [(c, "length", F.length(c) > n, fact_key) for c, n in LENGTH_LIMITS["fact_financials"].items()]
    account_id = F.col("account_id")
    account_rules = [
        (c, "not_null", F.col(c).isNull(), account_id) for c in ("account_name", "account_type", "source_system")
    ] + [(c, "length", F.length(c) > n, account_id) for c, n in LENGTH_LIMITS["dim_account"].items()]
    return (
        _row_violations(checked, "fact_financials", fact_rules)
        .unionByName(_row_violations(accounts, "dim_account", account_rules))
        .unionByName(_repeats(accounts, "dim_account", "account_id"))
        .unionByName(_repeats(accounts, "dim_account", "account_key"))
        .unionByName(_repeats(sources, "dim_source", "source_name"))
        .distinct()
    )


#: Columns that must be filled, and greatest lengths, of the stored tables.
FILLED = {"fact_financials": ("amount", "currency"), "dim_account": ("account_name", "account_type", "source_system")}
LENGTHS = {
    "fact_financials": LENGTH_LIMITS["fact_financials"],
    "dim_account": LENGTH_LIMITS["dim_account"] | {"source_system": 50},
    "dim_source": {"source_name": 50},
}
UNIQUE = {
    "fact_financials": ("fact_key",),
    "dim_account": ("account_key", "account_id"),
    "dim_date": ("date_key",),
    "dim_source": ("source_key", "source_name"),
}


def check_tables(facts: DataFrame, accounts: DataFrame, sources: DataFrame, calendar: DataFrame) -> DataFrame:
    """How many rows of a stored star schema break each rule; a row per rule, also if nothing breaks it.

    Foreign keys (``fk``), repeated values (``unique``, where every row that shares its
    value counts), missing values (``not_null``) and overlong ones (``length``).
    """
    keyed = facts
    foreign = {
        "account_key": accounts.select("account_key"),
        "source_key": sources.select("source_key"),
        "period_start_key": calendar.select(F.col("date_key").alias("period_start_key")),
        "period_end_key": calendar.select(F.col("date_key").alias("period_end_key")),
    }
    for column, keys in foreign.items():
        keyed = keyed.join(keys.distinct().withColumn(f"_{column}", F.lit(True)), column, "left")
    results = []
    for table, rows in (("fact_financials", keyed), ("dim_account", accounts), ("dim_source", sources)):
        broken = {(c, "fk"): F.col(f"_{c}").isNull() for c in foreign if rows is keyed}
        broken |= {(c, "not_null"): F.col(c).isNull() for c in FILLED.get(table, ())}
        broken |= {(c, "length"): F.length(c) > most for c, most in LENGTHS[table].items()}
        counts = rows.agg(F.count("*").alias("checked"), *[F.count_if(b).alias("_".join(rule)) for rule, b in broken.items()])
        found = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"{c}_{r}").alias("violations")) for c, r in broken]
        results.append(counts.select(F.lit(table).alias("table_name"), "checked", F.inline(F.array(*found))))
    for table, rows in (("fact_financials", facts), ("dim_account", accounts), ("dim_source", sources), ("dim_date", calendar)):
        for column in UNIQUE[table]:
            times = rows.groupBy(column).agg(F.count("*").alias("times"))
            shared = F.sum(F.when(F.col(column).isNotNull() & (F.col("times") > 1), F.col("times")))
            counts = times.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("checked"), F.coalesce(shared, F.lit(0)).alias("violations"))
            results.append(counts.select(F.lit(table).alias("table_name"), "checked", F.lit(column).alias("column_name"), F.lit("unique").alias("rule"), "violations"))
    return functools.reduce(DataFrame.unionByName, results).select("table_name", "column_name", "rule", "checked", "violations")


def wide_ledger(ledger_rows: DataFrame) -> DataFrame:
    """One wide row per ledger line with account, calendar and source attributes.

    ``ledger_rows`` is the line-level ledger (see
    :func:`finledger.plans.ledger.ledger_line_rows`), or facts joined with their
    dimensions, whose ``fact_key`` is kept. Rows are not sorted; sort on request.
    """
    key = F.col("fact_key") if "fact_key" in ledger_rows.columns else F.monotonically_increasing_id()
    return ledger_rows.select(
        key.alias("fact_key"),
        "account_name",
        "account_type",
        "account_category",
        F.col("parent_account").alias("parent_account_name"),
        "amount",
        "currency",
        "year",
        "quarter",
        "month",
        year_quarter_label(F.col("year"), F.col("quarter")).alias("year_quarter"),
        "period_start",
        "period_end",
        month_name_of(F.col("month")).alias("month_name"),
        year_month_label(F.col("year"), F.col("month")).alias("year_month"),
        "source_system",
        "source_record_id",
    )
