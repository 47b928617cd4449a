"""Column expressions for cleaning raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, lit, nullif

# The code points with the Unicode White_Space property. Plain trim() removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return nullif(text, lit(""))


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return empty_to_null(btrim(text, lit(WHITE_SPACE)))


def full_name() -> Column:
    """Concatenate a client's last name, first name and patronymic with spaces, skipping nulls."""
    return concat_ws(" ", "last_name", "first_name", "patronymic")
