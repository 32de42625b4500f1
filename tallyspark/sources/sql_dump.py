"""Read rows out of a SQL text dump, and write tables back out as SQL INSERT text.

The dump arrives as one row per line. Lines are grouped into statements: a
statement starts on a line that begins with INSERT, DROP, CREATE, LOCK, UNLOCK
or a comment, and runs until the next such line. Finding each line's statement
start is a running maximum in line order; to keep every window small however
long a file is, lines are cut into fixed-size buckets, each bucket's last start
is carried forward through a (small) per-bucket summary, and the running
maximum is taken inside each bucket only.

Statement text is parsed with regular expressions that match quoted strings
first (possessive quantifiers, so long strings cannot overflow the regex
stack), which keeps ``;``, ``,``, ``(`` and ``)`` inside strings intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stable_checkpoint

DUMP_TABLES = ["analysis", "prosandcons", "documents"]

_START = r"^(INSERT|DROP|CREATE|LOCK|UNLOCK)\b|^--|^/\*"
_QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"
_TUPLE = r"\((?:'(?:[^'\\]++|\\.|'')*+'|[^'()]++)*+\)"
_VALUE = r"'(?:[^'\\]++|\\.|'')*+'|[^,'\s][^,']*"
_PLACEHOLDER = "\u0000"


def statements(lines: DataFrame, bucket_lines: int = 4096) -> DataFrame:
    """Group dump lines into statements: (source_file, line_no of first line, text)."""
    is_start = F.col("line").rlike(_START)
    staged = lines.select("source_file", "line_no", "line",
                          F.when(is_start, F.col("line_no")).alias("_start"),
                          F.floor(F.col("line_no") / bucket_lines).alias("_bucket"))
    # The last start line of each bucket, carried into the buckets after it.
    per_bucket = staged.groupBy("source_file", "_bucket").agg(F.max("_start").alias("_bucket_start"))
    carry_w = Window.partitionBy("source_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("source_file", "_bucket", F.max("_bucket_start").over(carry_w).alias("_before"))
    inside_w = Window.partitionBy("source_file", "_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    located = staged.join(carried, ["source_file", "_bucket"]).withColumn(
        "stmt", F.coalesce(F.max("_start").over(inside_w), F.col("_before")))
    located = located.filter(F.col("stmt").isNotNull())
    grouped = located.groupBy("source_file", "stmt").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    return grouped.select("source_file", F.col("stmt").alias("line_no"),
                          F.array_join(F.transform("_lines", lambda r: r["line"]), "\n").alias("text"))


def decode_sql_string(value: Column) -> Column:
    """Literal value of a dump token: bare NULL is NULL; quotes are removed and
    '' -> ', \\\\ -> \\, \\n -> newline, \\t -> tab; other tokens are trimmed."""
    v = F.regexp_replace(value, r"^\s+|\s+$", "")
    quoted = v.startswith("'") & v.endswith("'") & (F.length(v) >= 2)
    body = v.substr(F.lit(2), F.length(v) - 2)
    body = F.regexp_replace(body, r"\\\\", _PLACEHOLDER)
    body = F.regexp_replace(body, r"\\n", "\n")
    body = F.regexp_replace(body, r"\\t", "\t")
    body = F.regexp_replace(body, "''", "'")
    body = F.regexp_replace(body, _PLACEHOLDER, "\\\\")
    return F.when(quoted, body).when(F.upper(v) == "NULL", F.lit(None).cast("string")).otherwise(v)


def parse_inserts(lines: DataFrame, tables: list[str] = DUMP_TABLES) -> tuple[DataFrame, DataFrame]:
    """Value tuples of complete INSERT statements for ``tables``.

    Returns (tuples, report): tuples are (table_name, source_file, line_no,
    tuple_no, values array<string>); report counts the statements read and
    skipped (other statements, other tables, incomplete ones).
    """
    stmts = statements(lines)
    text = F.col("text")
    unquoted = F.regexp_replace(text, _QUOTED, "")
    complete = ~unquoted.contains("'") & F.regexp_replace(unquoted, r"\s+$", "").endswith(";")
    table = F.regexp_extract(text, r"^INSERT\s+INTO\s+`?([A-Za-z0-9_]+)`?", 1)
    wanted = (table != "") & table.isin(tables) & complete
    classified = stmts.withColumns({"table_name": table, "_wanted": wanted})
    report = classified.agg(F.count(F.lit(1)).alias("statements"),
                            F.count_if(F.col("_wanted")).alias("inserts_read"),
                            F.count_if(~F.col("_wanted")).alias("skipped"))
    values_part = F.regexp_extract(text, r"(?s)\bVALUES\s*(.*)$", 1)
    tuples = classified.filter("_wanted").select(
        "table_name", "source_file", "line_no",
        F.posexplode(F.regexp_extract_all(values_part, F.lit(_TUPLE), 0)).alias("_pos", "_tuple"))
    inner = F.expr("substring(_tuple, 2, length(_tuple) - 2)")
    tokens = F.regexp_extract_all(inner, F.lit(_VALUE), 0)
    values = F.transform(tokens, lambda t: decode_sql_string(t))
    rows = tuples.select("table_name", "source_file", "line_no", (F.col("_pos") + 1).cast("int").alias("tuple_no"),
                         values.alias("values"))
    return rows, report


def ingest_sql_dump(lines: DataFrame, tables: list[str] = DUMP_TABLES) -> tuple[DataFrame, DataFrame]:
    """Rows of the dump's INSERT statements: the leading bare integer is the row id,
    the remaining values follow in order. Returns (rows, report) as ``parse_inserts``."""
    tuples, report = parse_inserts(lines, tables)
    rows = tuples.select("table_name", "source_file", "line_no", "tuple_no",
                         F.element_at("values", 1).try_cast("bigint").alias("row_id"),
                         F.slice("values", 2, F.size("values")).alias("vals"))
    return rows, report


def sql_literal(c: Column, data_type: str) -> Column:
    """A value as SQL text: NULL bare, booleans TRUE/FALSE, everything else single-quoted
    with backslashes doubled, then single quotes doubled."""
    if data_type == "boolean":
        return F.when(c.isNull(), F.lit("NULL")).when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    text = c.cast("string")
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), "'", "''")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def export_sql_inserts(df: DataFrame, table: str, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One INSERT statement per row, beside the ``keep`` columns."""
    types = dict(df.dtypes)
    literals = [sql_literal(F.col(c), types[c]) for c in columns]
    line = F.concat(F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("),
                    F.concat_ws(", ", *literals), F.lit(");"))
    return df.select(*(keep or []), line.alias("line"))


def write_sql_inserts(lines: DataFrame, path: str) -> None:
    """Write the statements as one text file, in their order.

    They are staged first, so that the one task that writes the file only copies finished lines.
    """
    stable_checkpoint(lines.select("line")).coalesce(1).write.mode("overwrite").text(path)
