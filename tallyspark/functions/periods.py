"""Parse free-text statement periods into a canonical label, fiscal year and order.

Rules, tried in order on the trimmed text (first match wins):

* ``TTM`` in any case: label ``TTM``, no fiscal year, sort_order 999999.
* ``YYYY.5``: ``Sep YYYY``, a half year ending in September.
* ``YYYY`` or ``YYYY.0``: ``Mar YYYY``.
* ``Mon-YY`` in any case: ``Mon 20YY``.
* ``Mon YYYY``, optionally followed by a suffix such as ``9m``:
  ``Mon YYYY`` or ``Mon YYYY (9m)``; a suffix marks a part year and adds 1 to
  the sort order.
* anything else keeps its text, with no fiscal year and sort_order 0.

The fiscal year ends in March: January to March belong to the same year,
April to December to the next. sort_order is year * 100 + month number. A
three-letter name that is not a month counts as March.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month abbreviations and their numbers.
MONTH_NUMBERS = {
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}

TTM_SORT_ORDER = 999999

_YEAR_ONLY = r"^([0-9]{4})(\.[05])?$"
_MONTH_FIRST = r"^([A-Za-z]{3})(-[0-9]{2}|\s+[0-9]{4}(\s+.*)?)$"
_DASH_YEAR = r"^[A-Za-z]{3}-([0-9]{2})$"
_SPACE_YEAR = r"^[A-Za-z]{3}\s+([0-9]{4})(\s+.*)?$"

_PERIOD = r"^(?:[Tt][Tt][Mm]|[0-9]{4}(?:\.[05])?|[A-Za-z]{3}(?:-[0-9]{2}|\s+[0-9]{4}(?:\s+.*)?))$"

PERIOD_FIELDS = ["year_label", "fiscal_year", "sort_order", "is_ttm", "is_half_year"]


def _month_number(mon: Column) -> Column:
    months = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(months[mon], F.lit(3))


def _fiscal_year(year: Column, month: Column) -> Column:
    return F.when(month < 4, year).otherwise(year + 1)


def is_period(text: str) -> Column:
    """Whether the trimmed text names a fiscal year or the trailing twelve months.

    One pattern, so that a filter on it stays small when it is pushed to the scan.
    """
    return F.col(text).rlike(_PERIOD)


def with_period(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add the parsed period of the trimmed text column ``text``.

    Adds ``year_label, fiscal_year, sort_order, is_ttm, is_half_year`` (each
    with ``prefix``); a NULL text gives NULL in all five. The pieces are
    extracted once in their own projection so the final expression stays small.
    """
    t = F.col(text)
    pieces = df.withColumns({
        "_p_year": F.regexp_extract(t, _YEAR_ONLY, 1),
        "_p_frac": F.regexp_extract(t, _YEAR_ONLY, 2),
        "_p_mon": F.initcap(F.lower(F.regexp_extract(t, _MONTH_FIRST, 1))),
        "_p_yy": F.regexp_extract(t, _DASH_YEAR, 1),
        "_p_yyyy": F.regexp_extract(t, _SPACE_YEAR, 1),
        "_p_sfx": F.regexp_replace(F.regexp_extract(t, _SPACE_YEAR, 2), r"^\s+|\s+$", ""),
    })
    year_only = F.col("_p_year") != ""
    half = year_only & (F.col("_p_frac") == ".5")
    dash = F.col("_p_yy") != ""
    spaced = F.col("_p_yyyy") != ""
    ttm = F.upper(t) == "TTM"
    year = (
        F.when(year_only, F.col("_p_year").cast("int"))
        .when(dash, F.lit(2000) + F.col("_p_yy").cast("int"))
        .when(spaced, F.col("_p_yyyy").cast("int"))
    )
    month = F.when(half, F.lit(9)).when(year_only, F.lit(3)).otherwise(_month_number(F.col("_p_mon")))
    suffixed = spaced & (F.col("_p_sfx") != "")
    staged = pieces.withColumns({"_p_y": year, "_p_m": month})
    y = F.col("_p_y")
    m = F.col("_p_m")
    parsed = ~ttm & y.isNotNull()
    label = (
        F.when(ttm, F.lit("TTM"))
        .when(half, F.concat(F.lit("Sep "), y.cast("string")))
        .when(year_only, F.concat(F.lit("Mar "), y.cast("string")))
        .when(suffixed, F.format_string("%s %d (%s)", F.col("_p_mon"), y, F.col("_p_sfx")))
        .when(parsed, F.format_string("%s %d", F.col("_p_mon"), y))
        .otherwise(t)
    )
    out = staged.withColumns({
        prefix + "year_label": label,
        prefix + "fiscal_year": F.when(parsed, _fiscal_year(y, m)).cast("int"),
        prefix + "sort_order": F.when(t.isNull(), F.lit(None))
        .when(ttm, F.lit(TTM_SORT_ORDER))
        .when(parsed, y * 100 + m + F.when(suffixed, 1).otherwise(0))
        .otherwise(F.lit(0)).cast("int"),
        prefix + "is_ttm": F.when(t.isNotNull(), ttm),
        prefix + "is_half_year": F.when(t.isNotNull(), ~ttm & (half | suffixed)),
    })
    return out.drop("_p_year", "_p_frac", "_p_mon", "_p_yy", "_p_yyyy", "_p_sfx", "_p_y", "_p_m")
