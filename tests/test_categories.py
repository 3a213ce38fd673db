"""Keyword categorisation: rule order, name before parent, types that map straight."""

from __future__ import annotations

from finledger.operators.categories import categorize_accounts, check_categories

# Made-up rules for the test: 'it' comes before 'utilities' and 'audit', 'income' before 'tax'.
RULES = [
    (1, 1, "Revenue", "income"),
    (2, 3, "Technology & IT", "it"),
    (3, 3, "Technology & IT", " SOFTWARE "),
    (4, 4, "Professional Services", "audit"),
    (5, 5, "Travel & Entertainment", "hotel"),
    (6, 6, "Facilities & Operations", "rent"),
    (7, 6, "Facilities & Operations", "utilities"),
    (8, 2, "Marketing & Advertising", "marketing"),
    (9, 10, "Taxes & Fees", "tax"),
    (10, 99, "Obsolete Bucket", "suspense"),
]


def _rules(spark):
    return spark.createDataFrame(RULES, "rule_id int, priority int, category string, keyword string")


def test_ordered_substring_rules(spark):
    lines = spark.createDataFrame(
        [
            ("Utilities", "expense", None),
            ("Audit Fees", "expense", None),
            ("Income Tax", "expense", None),
            ("Hotel", "expense", "Marketing"),
            ("Banners", "expense", "Marketing"),
            ("Rent", "expense", "Overheads"),
            ("Sundry", "expense", None),
            ("Sundry", "expense", ""),
            ("Cloud Software", "expense", None),
            ("Widgets", "revenue", "Marketing"),
            ("Widgets", "cogs", None),
            ("  Rent\t", None, None),
            (None, "expense", None),
        ],
        "account_name string, account_type string, parent_account string",
    )
    got = {
        (r.account_name, r.account_type, r.parent_account): r.account_category
        for r in categorize_accounts(lines, _rules(spark)).collect()
    }
    assert got[("Utilities", "expense", None)] == "Technology & IT"
    assert got[("Audit Fees", "expense", None)] == "Technology & IT"
    assert got[("Income Tax", "expense", None)] == "Revenue"
    assert got[("Hotel", "expense", "Marketing")] == "Travel & Entertainment"
    assert got[("Banners", "expense", "Marketing")] == "Marketing & Advertising"
    assert got[("Rent", "expense", "Overheads")] == "Facilities & Operations"
    assert got[("Sundry", "expense", None)] == "Other Expenses"
    assert got[("Sundry", "expense", "")] == "Other Expenses"
    assert got[("Cloud Software", "expense", None)] == "Technology & IT"
    assert got[("Widgets", "revenue", "Marketing")] == "Revenue"
    assert got[("Widgets", "cogs", None)] == "Cost of Goods Sold"
    assert got[("Rent", "other", None)] == "Facilities & Operations"
    assert len(got) == 12


def test_check_categories_flags_unknown(spark):
    got = [tuple(r) for r in check_categories(_rules(spark)).collect()]
    assert got == [("Obsolete Bucket", 1)]
