"""Column-level helpers shared by the operators: text, money, dates and ids."""

from finledger.functions.dates import parse_period_date
from finledger.functions.ids import account_id_of
from finledger.functions.money import exact_avg, pct, round_quotient, to_money
from finledger.functions.text import strip_unicode

__all__ = [
    "account_id_of",
    "exact_avg",
    "parse_period_date",
    "pct",
    "round_quotient",
    "strip_unicode",
    "to_money",
]
