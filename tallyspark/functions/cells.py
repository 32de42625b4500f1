"""Column helpers that turn spreadsheet text cells into clean values.

Sheets land with every cell as text. These helpers keep the cleaning inside
Spark expressions (no Python UDF), so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings the source sheets use for a missing cell (compared after trimming).
NULL_TOKENS = ["NULL", "Null", "null", "nan", ""]

# A number in a sheet: optional minus, digits, optional fraction. Anything else
# ("12d", "1,234.50", "--", "(45.2)") is unreadable and becomes NULL.
NUMBER_PATTERN = r"^\s*-?[0-9]+(?:\.[0-9]+)?\s*$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Trim leading and trailing white space, newlines and tabs included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_cell(c: str | Column) -> Column:
    """Trimmed text, or NULL when the cell is missing or a null token."""
    t = strip_space(c)
    return F.when(t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def exact_cell(c: str | Column) -> Column:
    """The text as it is, outer white space included, or NULL for a missing cell or null token."""
    return F.when(~strip_space(c).isin(NULL_TOKENS), _col(c))


def parse_number(c: str | Column) -> Column:
    """Double from a text cell; NULL unless it reads as a plain decimal number."""
    return F.when(_col(c).rlike(NUMBER_PATTERN), _col(c).try_cast("double"))


def symbol_of(c: str | Column) -> Column:
    """Company key: trimmed, upper-cased, NULL for null tokens."""
    return F.upper(clean_cell(c))


def ticker_symbol(c: str | Column) -> Column:
    """Company key from an exchange ticker: drop a trailing '.NS', trim, upper-case."""
    return F.upper(strip_space(F.regexp_replace(_col(c), r"\.NS$", "")))
