"""Streams and merges keep the warehouse's own facts current, also after a stop."""

import os

from small_books import values

from tallyspark.operators import similarity
from tallyspark.plans import jobs
from tallyspark.plans.books import Books
from tallyspark.session import scratch_folder
from tallyspark.sources.tables import read_raw
from tallyspark.sources.warehouse import Warehouse
from tallyspark.streaming import facts


def land(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_quotes_reach_the_price_fact_across_restarts(spark, data_dir):
    root, run = os.path.join(data_dir, "odd"), scratch_folder(spark, "stream")
    quotes = read_raw(spark, root, "price_quotes")
    late = "landed_at < '2015-01-01'"  # the older files arrive last
    for part in (quotes.filter(f"not ({late})"), quotes.filter(late), quotes.filter(late)):
        land(part, f"{run}/landing")
        fact = facts.stream_price_quotes(spark, f"{run}/landing", f"{run}/tables", f"{run}/checkpoint", files_per_batch=1)
    wh = Warehouse(spark, f"{run}/tables")
    assert values(fact) == values(wh.read("fact_stock_price")) == values(Books(spark, root).prices)
    before, upserted, after = wh.last_upsert("fact_stock_price").first()
    assert before == after == fact.count() and 0 < upserted < after


def test_statements_reach_the_fact_that_the_load_writes(spark, data_dir):
    root, run = os.path.join(data_dir, "odd"), scratch_folder(spark, "stream")
    b = Books(spark, root).run
    sheets, restated = read_raw(spark, root, "profitandloss"), "source_file like '%_restated%'"
    for part in (sheets.filter(restated), sheets.filter(f"not ({restated})")):
        land(part, f"{run}/landing")
        fact, _rejects = facts.stream_statement_upserts(spark, f"{run}/landing", f"{run}/tables", f"{run}/checkpoint", b.master)
    assert values(fact) == values(b.known(b.pl), *facts.STREAM_COLUMNS)
    jobs.load_star(spark, root, f"{run}/tables", b)
    assert Warehouse(spark, f"{run}/tables").read("fact_profit_loss").count() == fact.count()


def test_restated_rows_replace_whole_rows(spark):
    row = "symbol string, year_label string, sales double, operating_profit double, net_profit double, eps double"
    target = spark.createDataFrame([("A", "Mar 2023", 1.0, 1.0, 1.0, 1.0), ("B", "Mar 2023", 2.0, 2.0, 2.0, 2.0)], row)
    batch = spark.createDataFrame([("A", "Mar 2023", None, 5.0, 5.0, None), ("A", "Mar 2024", 6.0, 6.0, 6.0, 6.0)], row)
    folder = scratch_folder(spark, "warehouse")
    for _ in range(2):
        assert values(jobs.merge_restatements(target, batch, folder)) == [
            ("A", "Mar 2023", None, 5.0, 5.0, None, True), ("A", "Mar 2024", 6.0, 6.0, 6.0, 6.0, True), ("B", "Mar 2023", 2.0, 2.0, 2.0, 2.0, False)]
    assert tuple(Warehouse(spark, folder).last_upsert("profit_loss_restated").first()) == (2, 2, 3)
    assert not [r for r in jobs.merge_restatements(target, batch.limit(0), folder).collect() if r["from_batch"]]


def test_an_upsert_computes_its_batch_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    batch = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0)], "symbol string, price double").mapInPandas(count, "symbol string, price double")
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    wh.replace_table("prices", spark.createDataFrame([("A", 0.0), ("D", 4.0)], "symbol string, price double"))
    wh.upsert("prices", batch, ["symbol"])
    assert seen.value == 3 and values(wh.read("prices")) == [("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 4.0)]


def test_hash_buckets_do_not_grow_with_companies():
    for companies in (0, 100, 25_000, 10_000_000):
        _tables, bits = similarity.hash_shape(companies)
        assert companies / 2 ** bits <= 150
