"""Normalisation of raw ledger lines.

A raw line is one account, period and amount as an extractor hands it over:
``line_id, account_name, account_type, parent_account, period_start,
period_end, amount (double), currency, source_system, source_account_id,
source_record_id``. Normalisation trims the name, applies defaults, derives the
account id, parses the period dates, categorises the account and types the
amount as ``decimal(20,2)``. Lines that cannot load become rejects with a reason;
lines whose amount is exactly zero are dropped and counted in neither.

Everything here is a single projection over the input, so it runs inside the
scan's whole-stage code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.functions.dates import parse_period_date
from finledger.functions.ids import account_id_of
from finledger.functions.money import to_money
from finledger.functions.text import strip_unicode
from finledger.operators.categories import category_of, ordered_rules

# Reject reasons, tested in this order.
MISSING_NAME = "AttributeError"
BAD_DATE = "ValueError"
MISSING_AMOUNT = "TypeError"

NORMALIZED_COLUMNS = (
    "line_id",
    "account_id",
    "account_name",
    "account_type",
    "account_category",
    "parent_account",
    "source_system",
    "source_account_id",
    "period_start",
    "period_end",
    "amount",
    "currency",
    "source_record_id",
)

REJECT_COLUMNS = (
    "line_id",
    "source_system",
    "account_name",
    "account_type",
    "parent_account",
    "period_start",
    "period_end",
    "amount",
    "currency",
    "error_message",
    "error_type",
)


def stage_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines with every normalised value and a ``status`` computed side by side.

    ``status`` is NULL for an accepted line, ``zero`` for an amount of exactly 0,
    else the reject reason. The raw values stay under ``raw_*`` names so that
    rejects can be written as they arrived. Columns named in ``keep`` pass through.
    """
    name = strip_unicode(F.col("account_name"))
    account_type = F.coalesce(F.col("account_type"), F.lit("other"))
    source = F.coalesce(F.col("source_system"), F.lit("unknown"))
    start = parse_period_date(F.col("period_start"))
    end = parse_period_date(F.col("period_end"))
    amount = to_money(F.col("amount"))
    staged = lines.select(
        F.col("line_id"),
        name.alias("account_name"),
        account_type.alias("account_type"),
        F.col("parent_account"),
        source.alias("source_system"),
        F.col("source_account_id"),
        F.col("source_record_id"),
        start.alias("period_start"),
        end.alias("period_end"),
        amount.alias("amount"),
        F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"),
        F.col("account_name").alias("raw_account_name"),
        F.col("account_type").alias("raw_account_type"),
        F.col("period_start").alias("raw_period_start"),
        F.col("period_end").alias("raw_period_end"),
        F.col("amount").alias("raw_amount"),
        F.col("currency").alias("raw_currency"),
        *[F.col(c) for c in keep],
    )
    status = (
        F.when(F.col("raw_amount") == 0, F.lit("zero"))
        .when(F.col("raw_account_name").isNull(), F.lit(MISSING_NAME))
        .when(F.col("period_start").isNull() | F.col("period_end").isNull(), F.lit(BAD_DATE))
        .when(F.col("amount").isNull(), F.lit(MISSING_AMOUNT))
    )
    return staged.withColumn("status", status)


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Staged lines that load, with their account id but without categories.

    The account id is declared non-null (every accepted line has a name), so the
    not-null filters Spark infers for joins and groupings on it fold away instead
    of hashing each line twice.
    """
    account_id = F.coalesce(
        account_id_of(F.col("source_system"), F.col("account_type"), F.col("account_name")), F.lit("")
    )
    return stage_lines(lines).where(F.col("status").isNull()).withColumn("account_id", account_id)


def normalize_lines(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Accepted lines in the normalised-line schema, one row per input row (repeats kept)."""
    rule_list = ordered_rules(rules)
    return accepted_lines(lines).select(
        *[
            category_of(rule_list).alias("account_category")
            if c == "account_category"
            else F.col(c)
            for c in NORMALIZED_COLUMNS
        ]
    )


def split_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot load, with their raw values, an error type and a message."""
    return rejects_of(stage_lines(lines))


def rejects_of(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`split_rejects` of staged lines; columns named in ``keep`` pass through."""
    message = (
        F.when(F.col("status") == MISSING_NAME, F.lit("account_name is missing"))
        .when(
            F.col("status") == BAD_DATE,
            F.concat(
                F.lit("invalid or missing period date: start="),
                F.coalesce(F.col("raw_period_start"), F.lit("NULL")),
                F.lit(", end="),
                F.coalesce(F.col("raw_period_end"), F.lit("NULL")),
            ),
        )
        .otherwise(F.lit("amount is missing or not a number"))
    )
    return staged.where(F.col("status").isNotNull() & (F.col("status") != "zero")).select(
        F.col("line_id"),
        F.col("source_system"),
        F.col("raw_account_name").alias("account_name"),
        F.col("raw_account_type").alias("account_type"),
        F.col("parent_account"),
        F.col("raw_period_start").alias("period_start"),
        F.col("raw_period_end").alias("period_end"),
        F.col("raw_amount").alias("amount"),
        F.col("raw_currency").alias("currency"),
        message.alias("error_message"),
        F.col("status").alias("error_type"),
        *keep,
    )


def clean_amounts(lines: DataFrame) -> DataFrame:
    """Lines with a non-zero amount, typed as ``decimal(20,2)`` (zero test on the raw value)."""
    return lines.where(F.col("amount").isNotNull() & (F.col("amount") != 0)).select(
        "line_id", to_money(F.col("amount")).alias("amount")
    )


def assign_account_ids(lines: DataFrame) -> DataFrame:
    """The account id of every line with a name."""
    return lines.where(F.col("account_name").isNotNull()).select(
        "line_id",
        account_id_of(
            F.coalesce(F.col("source_system"), F.lit("unknown")),
            F.coalesce(F.col("account_type"), F.lit("other")),
            strip_unicode(F.col("account_name")),
        ).alias("account_id"),
    )


def parse_periods(lines: DataFrame) -> DataFrame:
    """Both period texts of every line as dates, NULL where they do not parse."""
    return lines.select(
        "line_id",
        parse_period_date(F.col("period_start")).alias("period_start"),
        parse_period_date(F.col("period_end")).alias("period_end"),
    )


def distinct_accounts(normalized: DataFrame) -> DataFrame:
    """One record per account id, taken from its line with the lowest line id.

    Attributes are grouping keys and the line id the only buffer, so the
    aggregation hashes and combines map-side; the pick of the first line runs on
    the reduced rows.
    """
    attrs = ["account_name", "account_type", "parent_account", "source_system", "source_account_id"]
    variants = normalized.groupBy("account_id", *attrs).agg(F.min("line_id").alias("first_line_id"))
    first = variants.groupBy("account_id").agg(
        F.min_by(F.struct(*attrs), F.col("first_line_id")).alias("a")
    )
    return first.select(
        "account_id",
        F.col("a.account_name").alias("account_name"),
        F.col("a.account_type").alias("account_type"),
        F.col("a.parent_account").alias("parent_account_id"),
        F.col("a.source_system").alias("source_system"),
        F.col("a.source_account_id").alias("source_account_id"),
    )
