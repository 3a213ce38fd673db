"""Stable account identity."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_id_of(source: Column, account_type: Column, name: Column) -> Column:
    """First 16 hex digits of SHA-256 of ``lower(source:type:name)``.

    The parent is not part of the identity, so same-named accounts under
    different parents merge; the source is, so ids differ across sources.
    """
    key = F.lower(F.concat_ws(":", source, account_type, name))
    return F.substring(F.sha2(key, 256), 1, 16)
