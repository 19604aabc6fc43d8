"""Trimming and strict parsing of raw input strings."""

from __future__ import annotations

from mulewatch.functions.numeric import finite_or_null

# Every character with the Unicode White_Space property. Spark's built-in ``trim`` removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITESPACE_SQL = "".join(f"\\u{ord(char):04X}" for char in WHITESPACE)
_INTEGER_PATTERN = "^[+-]?[0-9]+$"
_DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def trim_to_null(text: str) -> str:
    """Trim surrounding whitespace and convert empty strings to null."""
    return f"nullif(btrim({text}, '{_WHITESPACE_SQL}'), '')"


def parse_as_type(text: str, data_type: str) -> str:
    """Parse trimmed text as a string, int, bigint or double; null on invalid formats (``1,200``) or overflow."""
    if data_type == "string":
        return text
    if data_type == "double":
        return f"IF({text} RLIKE '{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
    return (
        f"IF({text} RLIKE '{_INTEGER_PATTERN}', try_cast({text} AS {data_type}), NULL)"
    )
