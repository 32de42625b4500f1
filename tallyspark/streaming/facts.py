"""Structured Streaming jobs that keep facts current as files land.

Both jobs read a landing folder as a file stream. Each micro-batch is merged with ``foreachBatch`` into a
versioned table that remembers when each row arrived, and the rows it changed are then upserted into the fact.
The merge keeps, per key, the row that arrived last by its own arrival order (not by when Spark saw it), so
the result does not depend on how files are cut into batches, on late files, or on duplicate deliveries. Micro-batch ``b`` writes table version ``b + 1``
computed from the newest version below it: when a restart replays a batch, it
rewrites the same version with the same rows. The stream's checkpoint
(offsets and commits) makes progress durable, so a restart neither loses nor
repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.numeric import round_half_away
from tallyspark.operators import clean
from tallyspark.session import write_once
from tallyspark.sources.prices import usable_quotes
from tallyspark.sources.tables import PRICE_QUOTES_SCHEMA, sheet_schema
from tallyspark.sources.warehouse import Warehouse

ARRIVAL = T.StructType([T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType()),
                        T.StructField("source_row", T.LongType())])
QUOTE_STATE = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("price_date", T.DateType()),
                            T.StructField("close_price", T.DoubleType()), T.StructField("arrival", ARRIVAL)])
QUOTE_TABLE = "stock_price_stream"


def _run(spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, merge, files_per_batch: int):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_price_quotes(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                        files_per_batch: int = 8) -> DataFrame:
    """Keep ``fact_stock_price`` current from quote files; returns the fact after the stream drains."""
    wh = Warehouse(spark, table_root)
    keys = ["symbol", "price_date"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = wh.read(QUOTE_TABLE, before=batch_id + 1, schema=QUOTE_STATE)
        arrived = usable_quotes(batch).select(*keys, round_half_away("close", 4).alias("close_price"), "arrival", F.lit(True).alias("in_batch"))
        both = current.withColumn("in_batch", F.lit(False)).unionByName(arrived)
        merged = both.groupBy(*keys).agg(
            F.max_by("close_price", "arrival").alias("close_price"), F.max("arrival").alias("arrival"), F.max("in_batch").alias("in_batch"))
        wh.write_version(QUOTE_TABLE, merged, batch_id + 1)
        written = wh.read(QUOTE_TABLE, before=batch_id + 2, schema=merged.schema)
        wh.upsert("fact_stock_price", written.filter("in_batch").dropna(subset=keys).select(*keys, "close_price"), keys)

    _run(spark, landing, PRICE_QUOTES_SCHEMA, checkpoint, merge, files_per_batch)
    return wh.read("fact_stock_price")


STATEMENT_TABLE = "profit_loss_stream"
STREAM_COLUMNS = ["symbol", "year_label", "sales", "operating_profit", "net_profit", "eps", "dividend_payout_pct"]


def stream_statement_upserts(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                             master: DataFrame, files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Keep ``fact_profit_loss`` current from sheet files; returns (fact, rejected counts).

    The last row in load order (source_file, source_row) wins per (symbol,
    period), a later NULL overwriting an earlier value. Rows without a symbol
    or a readable period, and rows of companies missing from the master, are
    counted per batch in the rejects table. New periods join ``dim_year``. Rows that arrived before their company
    joined the master reach the fact with the next load of the star schema.
    """
    wh = Warehouse(spark, table_root)
    state_cols = clean.PL_COLUMNS + ["source_file", "source_row"]
    keys = ["symbol", "year_label"]
    known = write_once(master.select("symbol"), "known-companies")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = write_once(clean.clean_profit_loss(batch, dedupe=False), "statement-batch")
        rejected = batch.count() - rows.count()
        unknown = rows.join(known, "symbol", "left_anti").count()
        current = wh.read(STATEMENT_TABLE, before=batch_id + 1, schema=rows.schema)
        merged = clean.dedupe_keep_last(current.unionByName(rows.select(*state_cols)), keys)
        wh.write_version(STATEMENT_TABLE, merged.select(*state_cols), batch_id + 1)
        wh.replace_table("dim_year", clean.build_dim_year(batch, existing=wh.read("dim_year")))
        changed = wh.read(STATEMENT_TABLE, before=batch_id + 2).join(rows.select(*keys), keys, "left_semi").join(known, "symbol", "left_semi")
        wh.upsert("fact_profit_loss", changed.join(wh.read("dim_year").select("year_label", "year_id"), "year_label"), ["symbol", "year_id"])
        note = spark.createDataFrame([(batch_id, rejected, unknown)],
                                     "batch_id long, rejected_rows long, unknown_company_rows long")
        wh.write_version("profit_loss_stream_rejects", note, batch_id + 1)

    _run(spark, landing, sheet_schema("profitandloss"), checkpoint, merge, files_per_batch)
    fact = wh.read("fact_profit_loss").join(wh.read("dim_year"), "year_id").select(*STREAM_COLUMNS)
    rejects = spark.read.parquet(f"{table_root.rstrip('/')}/profit_loss_stream_rejects")
    return fact, rejects
