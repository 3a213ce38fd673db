"""Keyword categorisation of accounts.

Rules are rows of ``(rule_id, priority, category, keyword)``. Revenue and COGS
accounts map straight to their category; any other account takes the category
of the first keyword, by priority then rule id, found as a substring of its
lower-cased name, then of ``name + ' ' + parent``; otherwise Other Expenses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.functions.text import strip_unicode

# The standard category taxonomy, in the order the reports list it.
STANDARD_CATEGORIES = (
    "Revenue",
    "Cost of Goods Sold",
    "Payroll & Compensation",
    "Marketing & Advertising",
    "Technology & IT",
    "Professional Services",
    "Travel & Entertainment",
    "Facilities & Operations",
    "Office & Administrative",
    "Research & Development",
    "Depreciation & Amortization",
    "Taxes & Fees",
    "Other Expenses",
)

DEFAULT_CATEGORY = "Other Expenses"


def ordered_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """The rules as ``(keyword, category)`` in match order, keywords trimmed and lower-cased."""
    rows = (
        rules.select(
            strip_unicode(F.lower("keyword")).alias("keyword"),
            F.col("category"),
            F.col("priority"),
            F.col("rule_id"),
        )
        .where(F.col("keyword").isNotNull() & F.col("category").isNotNull())
        .orderBy("priority", "rule_id")
        .collect()
    )
    return [(r["keyword"], r["category"]) for r in rows]


def _sql_text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


# Separates the keywords of a rule list in one constant, which Spark splits once per query.
_BETWEEN = "\x1e"


def _first_hit_sql(text: str, rules: list[tuple[str, str]]) -> str:
    """The category of the first keyword in ``text``, which is computed once per row."""
    if not rules:
        return "CAST(NULL AS STRING)"
    keywords, categories = (f"split({_sql_text(_BETWEEN.join(x))}, '{_BETWEEN}')" for x in zip(*rules))
    place = f"CAST(array_position(transform({keywords}, k -> contains(t, k)), true) AS INT) - 1"
    return f"get(transform(array({text}), t -> get({categories}, {place})), 0)"


def category_of(
    rules: list[tuple[str, str]],
    name: str = "account_name",
    account_type: str = "account_type",
    parent: str = "parent_account",
) -> Column:
    """The category of an account from its trimmed name, defaulted type and parent columns.

    The rules are two constant arrays in match order, so the expression stays
    small however many there are.
    """
    by_name = _first_hit_sql(f"lower(`{name}`)", rules)
    by_parent = _first_hit_sql(f"lower(concat(`{name}`, ' ', `{parent}`))", rules)
    return F.expr(
        f"CASE WHEN `{account_type}` = 'revenue' THEN 'Revenue' "
        f"WHEN `{account_type}` = 'cogs' THEN 'Cost of Goods Sold' "
        f"ELSE coalesce({by_name}, CASE WHEN length(`{parent}`) > 0 THEN {by_parent} END, "
        f"{_sql_text(DEFAULT_CATEGORY)}) END"
    )


def categorize_accounts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """One category per distinct (trimmed name, defaulted type, parent) of raw lines."""
    rule_list = ordered_rules(rules)
    accounts = (
        lines.where(F.col("account_name").isNotNull())
        .select(
            strip_unicode(F.col("account_name")).alias("account_name"),
            F.coalesce(F.col("account_type"), F.lit("other")).alias("account_type"),
            F.col("parent_account"),
        )
        .distinct()
    )
    return accounts.withColumn("account_category", category_of(rule_list))


def check_categories(rules: DataFrame) -> DataFrame:
    """Categories used by rules that fall outside the standard taxonomy, with their rule counts."""
    return (
        rules.where(~F.col("category").isin(*STANDARD_CATEGORIES))
        .groupBy("category")
        .agg(F.count("*").alias("rules"))
    )
