"""CSV files that keep every value: quotes, commas, backslashes, line breaks, outer white space and nulls.

Fields are quoted by doubling quotes, the form that spreadsheets and databases read. A null is an empty field and an
empty text a quoted one; only in tables of a single column are rows with a null lost. Files have a header and are read with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for a quoted empty field while reading, where a plain one means null.
_EMPTY = "empty"


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header. Files with quoted line breaks are read whole, so their size is limited."""
    df.write.mode("overwrite").options(**_FORMAT, emptyValue='""', maxRecordsPerFile=rows_per_file).csv(folder)


def scan_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of CSV files with the columns of ``schema``, in this order; a value that does not fit its type fails."""
    rows = spark.read.schema(schema).options(**_FORMAT, emptyValue=_EMPTY, multiLine=True, mode="FAILFAST").csv(folder)
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in schema.fieldNames()])
