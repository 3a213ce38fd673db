"""Building blocks of the DuckDB reference SQL that tests compare the Spark plans with.

The reference SQL states each query's result independently of the Spark code:
categories come from a correlated keyword lookup instead of a CASE chain, first
lines from ``arg_min``, and ratios from integer arithmetic. Tables are expected
as views under their landing names (``ledger_lines``, ``category_rules`` ...).
"""

from __future__ import annotations

# Unicode White_Space as an RE2 character class body.
_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def date_sql(expr: str) -> str:
    head = f"split_part({expr}, 'T', 1)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END"
    )


def money_sql(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(20,2))"


def _round_quotient_sql(n: str, d: str) -> str:
    return (
        f"(({n}) // ({d}) + CASE WHEN 2 * abs(({n}) % ({d})) >= abs({d}) "
        f"THEN sign({n}) * sign({d}) ELSE 0 END)"
    )


def pct_sql(a: str, b: str) -> str:
    """round(a / b * 100, 2) half away from zero, NULL when b is 0 or NULL."""
    n = f"(CAST(({a}) * 100 AS HUGEINT) * 10000)"
    d = f"CAST(({b}) * 100 AS HUGEINT)"
    return f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE CAST({_round_quotient_sql(n, d)} AS DECIMAL(38,0)) * 0.01 END)"


def avg_sql(total: str, count: str) -> str:
    """total / count to six places, half away from zero."""
    n = f"(CAST(({total}) * 100 AS HUGEINT) * 10000)"
    d = f"CAST({count} AS HUGEINT)"
    return f"(CASE WHEN ({count}) IS NULL OR ({count}) = 0 THEN NULL ELSE CAST({_round_quotient_sql(n, d)} AS DECIMAL(38,0)) * 0.000001 END)"


def category_sql(name: str, atype: str, parent: str) -> str:
    def hit(text: str) -> str:
        return (
            f"(SELECT r.category FROM ref_rules r WHERE contains(lower({text}), r.kw) "
            f"ORDER BY r.priority, r.rule_id LIMIT 1)"
        )

    return (
        f"coalesce(CASE WHEN {atype} = 'revenue' THEN 'Revenue' WHEN {atype} = 'cogs' THEN 'Cost of Goods Sold' END, "
        f"CASE WHEN {atype} NOT IN ('revenue', 'cogs') THEN {hit(name)} END, "
        f"CASE WHEN {atype} NOT IN ('revenue', 'cogs') AND length({parent}) > 0 THEN {hit(f'{name} || chr(32) || {parent}')} END, "
        f"'Other Expenses')"
    )


# Staged raw lines: every normalised value and the load status side by side.
STAGED_LINES_CTE = f"""
ref_rules AS (
  SELECT category, {strip_sql('lower(keyword)')} AS kw, priority, rule_id
  FROM category_rules WHERE keyword IS NOT NULL AND category IS NOT NULL
),
ref_staged AS (
  SELECT line_id,
         {strip_sql('account_name')} AS account_name,
         coalesce(account_type, 'other') AS account_type,
         parent_account,
         coalesce(source_system, 'unknown') AS source_system,
         source_account_id, source_record_id,
         {date_sql('period_start')} AS period_start,
         {date_sql('period_end')} AS period_end,
         {money_sql('amount')} AS amount,
         coalesce(currency, 'USD') AS currency,
         account_name AS raw_account_name, account_type AS raw_account_type,
         period_start AS raw_period_start, period_end AS raw_period_end,
         amount AS raw_amount, currency AS raw_currency
  FROM ledger_lines
),
ref_status AS (
  SELECT *,
         CASE WHEN raw_amount = 0 THEN 'zero'
              WHEN raw_account_name IS NULL THEN 'AttributeError'
              WHEN period_start IS NULL OR period_end IS NULL THEN 'ValueError'
              WHEN amount IS NULL THEN 'TypeError' END AS status,
         CASE WHEN raw_account_name IS NOT NULL THEN
           substr(sha256(lower(source_system || ':' || account_type || ':' || account_name)), 1, 16) END AS account_id
  FROM ref_staged
),
ref_accepted AS (SELECT * FROM ref_status WHERE status IS NULL)"""

# The ledger: accepted lines with their account's first-line attributes.
LEDGER_CTE = f"""{STAGED_LINES_CTE},
ref_first AS (
  SELECT account_id,
         arg_min({{'n': account_name, 't': account_type, 'p': parent_account, 's': source_system,
                  'a': source_account_id}}, line_id) AS f
  FROM ref_accepted GROUP BY account_id
),
ref_accounts AS (
  SELECT account_id, f.n AS account_name, f.t AS account_type, f.p AS parent_account,
         f.s AS first_source_system, f.a AS first_source_account_id,
         {category_sql('f.n', 'f.t', 'f.p')} AS account_category
  FROM ref_first
),
ledger AS (
  SELECT l.line_id, l.account_id, a.account_name, a.account_type, a.account_category,
         a.parent_account, l.source_system, l.source_account_id, l.source_record_id,
         l.period_start, l.period_end, l.amount, l.currency,
         CAST(year(l.period_start) AS INTEGER) AS year,
         CAST(quarter(l.period_start) AS INTEGER) AS quarter,
         CAST(month(l.period_start) AS INTEGER) AS month,
         year(l.period_start) || '-Q' || quarter(l.period_start) AS year_quarter,
         strftime(l.period_start, '%Y-%m') AS year_month,
         strftime(l.period_start, '%B') AS month_name
  FROM ref_accepted l JOIN ref_accounts a USING (account_id)
)"""


def with_ledger(body: str) -> str:
    """A full reference query over the ledger CTE."""
    return f"WITH {LEDGER_CTE}\n{body}"


def with_staged(body: str) -> str:
    """A full reference query over the staged-lines CTE."""
    return f"WITH {STAGED_LINES_CTE}\n{body}"
