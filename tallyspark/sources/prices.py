"""Landed price quotes to the stock-price fact.

Quotes arrive late, twice, corrected, and one ticker may be re-sent in full
many times. Each (symbol, month) keeps the close of its last arrival, where
arrival order is (landed_at, source_file, source_row). Finding the last arrival
sorts quotes, so they are first dealt by symbol and month to as many tasks
as their number asks for, and a ticker holding a large share of rows is spread over its
months. With at most ``MOST_TASKS`` tasks Spark sends rows on one by one; with more, a task would hold all it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.cells import ticker_symbol
from tallyspark.functions.numeric import round_half_away

PRICE_COLUMNS = ["symbol", "price_date", "close_price"]
QUOTES_A_TASK, MOST_TASKS = 200_000, 200


def arrival_order() -> Column:
    return F.struct(F.col("landed_at"), F.col("source_file"), F.col("source_row"))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a real close, keyed by symbol, with their arrival order."""
    close = F.col("close")
    return quotes.filter(close.isNotNull() & ~F.isnan(close)).select(
        ticker_symbol("ticker").alias("symbol"),
        "price_date",
        close.alias("close"),
        arrival_order().alias("arrival"),
    )


def tasks_for(quotes: DataFrame) -> int:
    """How many tasks to deal quotes, or the prices made of them, to before they are sorted."""
    return min(max(-(-quotes.count() // QUOTES_A_TASK), 1), MOST_TASKS)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One close per (symbol, price_date): the last usable arrival, rounded to 4 decimals."""
    picked = usable_quotes(quotes).repartition(tasks_for(quotes), "symbol", "price_date").groupBy("symbol", "price_date").agg(
        F.max_by(F.col("close"), F.col("arrival")).alias("close"),
    )
    return picked.select("symbol", "price_date", round_half_away("close", 4).alias("close_price"))


def ingest_prices(quotes: DataFrame) -> DataFrame:
    """The stock-price fact from landed quotes."""
    return latest_quotes(quotes)
