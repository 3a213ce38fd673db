"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs).

    ``btrim`` with the character set is several times cheaper per row than the
    equivalent regular expression.
    """
    return F.btrim(col, F.lit(UNICODE_SPACES))
