"""The star schema of a landing folder, built in memory from its line feed.

The account and source dimensions of the landing folder are upserted with
the feed's accounts and sources, and every accepted line becomes a fact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.operators import warehouse
from finledger.operators.normalize import accepted_lines
from finledger.plans.ledger import ledger_accounts, ledger_line_rows
from finledger.plans.reference_sql import LEDGER_CTE
from finledger.sources.tables import read_table


class Star(NamedTuple):
    facts: DataFrame
    accounts: DataFrame
    sources: DataFrame


def upserted_accounts(lines: DataFrame, rules: DataFrame, existing: DataFrame) -> DataFrame:
    """The account dimension after a type-1 upsert of the feed's first-line accounts."""
    return warehouse.upsert_accounts(existing, ledger_accounts(lines, rules))


def upserted_sources(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """The source dimension with the feed's unseen sources added."""
    return warehouse.upsert_sources(existing, accepted_lines(lines).select("source_system"))


def build_star(lines: DataFrame, rules: DataFrame, account_dim: DataFrame, source_dim: DataFrame) -> Star:
    """Dimensions upserted with the feed, and one fact per accepted line."""
    accounts = upserted_accounts(lines, rules, account_dim)
    sources = upserted_sources(lines, source_dim)
    facts = warehouse.build_facts(accepted_lines(lines), accounts, sources)
    return Star(facts, accounts, sources)


def _landing_star(spark: SparkSession, folder: str) -> Star:
    return build_star(
        read_table(spark, folder, "ledger_lines"),
        read_table(spark, folder, "category_rules"),
        read_table(spark, folder, "account_dim"),
        read_table(spark, folder, "source_dim"),
    )


_UPSERT_ACCOUNTS_CTE = """,
inc AS (SELECT account_id, account_name, account_type, account_category, parent_account AS parent_account_name,
               first_source_system AS source_system, first_source_account_id AS source_account_id
        FROM ref_accounts),
acc AS (
  SELECT o.account_key, o.account_id,
         CASE WHEN i.account_id IS NOT NULL THEN i.account_name ELSE o.account_name END AS account_name,
         CASE WHEN i.account_id IS NOT NULL THEN i.account_type ELSE o.account_type END AS account_type,
         CASE WHEN i.account_id IS NOT NULL THEN i.account_category ELSE o.account_category END AS account_category,
         CASE WHEN i.account_id IS NOT NULL THEN i.parent_account_name ELSE o.parent_account_name END AS parent_account_name,
         CASE WHEN i.account_id IS NOT NULL THEN false ELSE o.is_parent END AS is_parent,
         o.source_system, o.source_account_id
  FROM account_dim o LEFT JOIN inc i ON o.account_id = i.account_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(account_key), 0) FROM account_dim) + row_number() OVER (ORDER BY account_id) AS BIGINT),
         account_id, account_name, account_type, account_category, parent_account_name, false,
         source_system, source_account_id
  FROM inc WHERE account_id NOT IN (SELECT account_id FROM account_dim)
),
src AS (
  SELECT source_key, source_name, source_description FROM source_dim
  UNION ALL
  SELECT CAST((SELECT coalesce(max(source_key), 0) FROM source_dim) + row_number() OVER (ORDER BY source_name) AS INTEGER),
         source_name, upper(substr(source_name, 1, 1)) || lower(substr(source_name, 2)) || ' Data Source'
  FROM (SELECT DISTINCT source_system AS source_name FROM ref_accepted
        WHERE source_system NOT IN (SELECT source_name FROM source_dim))
)"""

UPSERT_ACCOUNTS_SQL = f"WITH {LEDGER_CTE}{_UPSERT_ACCOUNTS_CTE}\nSELECT * FROM acc"


def upsert_accounts(spark: SparkSession, folder: str) -> DataFrame:
    accounts = upserted_accounts(
        read_table(spark, folder, "ledger_lines"),
        read_table(spark, folder, "category_rules"),
        read_table(spark, folder, "account_dim"),
    )
    return accounts.select(*warehouse.ACCOUNT_DIM_COLUMNS)


UPSERT_SOURCES_SQL = f"WITH {LEDGER_CTE}{_UPSERT_ACCOUNTS_CTE}\nSELECT * FROM src"


def upsert_sources(spark: SparkSession, folder: str) -> DataFrame:
    return upserted_sources(read_table(spark, folder, "ledger_lines"), read_table(spark, folder, "source_dim"))


def build_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_star(spark, folder).facts


CHECK_INTEGRITY_SQL = f"""WITH {LEDGER_CTE}{_UPSERT_ACCOUNTS_CTE},
facts AS (
  SELECT l.line_id, a.account_key, s.source_key, l.amount, l.currency, l.source_record_id
  FROM ref_accepted l JOIN acc a ON a.account_id = l.account_id JOIN src s ON s.source_name = l.source_system
),
v AS (
  SELECT 'fact_financials' AS t, 'account_key' AS c, 'fk' AS r, CAST(account_key AS VARCHAR) AS k FROM facts
   WHERE account_key NOT IN (SELECT account_key FROM acc)
  UNION ALL SELECT 'fact_financials', 'source_key', 'fk', CAST(source_key AS VARCHAR) FROM facts
   WHERE source_key NOT IN (SELECT source_key FROM src)
  UNION ALL SELECT 'dim_account', 'account_id', 'unique', account_id FROM acc GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_account', 'account_key', 'unique', CAST(account_key AS VARCHAR) FROM acc GROUP BY account_key HAVING count(*) > 1
  UNION ALL SELECT 'dim_source', 'source_name', 'unique', source_name FROM src GROUP BY source_name HAVING count(*) > 1
  UNION ALL SELECT 'dim_account', 'account_name', 'not_null', account_id FROM acc WHERE account_name IS NULL
  UNION ALL SELECT 'dim_account', 'account_type', 'not_null', account_id FROM acc WHERE account_type IS NULL
  UNION ALL SELECT 'dim_account', 'source_system', 'not_null', account_id FROM acc WHERE source_system IS NULL
  UNION ALL SELECT 'fact_financials', 'amount', 'not_null', CAST(line_id AS VARCHAR) FROM facts WHERE amount IS NULL
  UNION ALL SELECT 'fact_financials', 'currency', 'not_null', CAST(line_id AS VARCHAR) FROM facts WHERE currency IS NULL
  UNION ALL SELECT 'dim_account', 'account_name', 'length', account_id FROM acc WHERE length(account_name) > 500
  UNION ALL SELECT 'dim_account', 'account_type', 'length', account_id FROM acc WHERE length(account_type) > 100
  UNION ALL SELECT 'dim_account', 'account_category', 'length', account_id FROM acc WHERE length(account_category) > 200
  UNION ALL SELECT 'dim_account', 'parent_account_name', 'length', account_id FROM acc WHERE length(parent_account_name) > 500
  UNION ALL SELECT 'fact_financials', 'currency', 'length', CAST(line_id AS VARCHAR) FROM facts WHERE length(currency) > 10
  UNION ALL SELECT 'fact_financials', 'source_record_id', 'length', CAST(line_id AS VARCHAR) FROM facts
   WHERE length(source_record_id) > 255
)
SELECT DISTINCT t AS "table", c AS "column", r AS rule, k AS key FROM v"""


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    star = _landing_star(spark, folder)
    accounts, sources = star.accounts.cache(), star.sources.cache()
    return warehouse.check_integrity(star.facts, accounts, sources)


def wide_ledger(spark: SparkSession, folder: str) -> DataFrame:
    rows = ledger_line_rows(read_table(spark, folder, "ledger_lines"), read_table(spark, folder, "category_rules"))
    return warehouse.wide_ledger(rows)
