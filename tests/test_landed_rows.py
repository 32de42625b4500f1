"""What became of landed rows, restated figures, and CSV in and out."""

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import clean
from tallyspark.plans import jobs
from tallyspark.plans.books import Books
from tallyspark.session import scratch_folder
from tallyspark.sources.csv_files import scan_csv, write_csv
from tallyspark.sources.tables import SHEET_COLUMNS, read_raw, sheet_schema
from tallyspark.sources.warehouse import Warehouse


def sheet(spark, name, rows):
    """rows: dicts of cells; source_file defaults to a.xlsx."""
    columns = sheet_schema(name).fieldNames()
    return spark.createDataFrame([tuple({"source_file": "a.xlsx", **r}.get(c) for c in columns) for r in rows], sheet_schema(name))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_master_texts_keep_outer_space(spark):
    companies = sheet(spark, "companies", [{"symbol": " abc", "company_name": " A ", "about_company": " text\n", "website": " nan ", "source_row": 1}])
    row = clean.clean_company_master(companies, spark.createDataFrame([], "symbol string, sector string")).first()
    assert (row["symbol"], row["company_name"], row["about_company"], row["website"], row["sector"]) == ("ABC", "A", " text\n", None, "Other")


def test_csv_keeps_every_text(spark):
    texts = [None, "", " ", "a,b", '"', 'a"b', "\\", '\\"', "x\\", "\n", "\r", "\r\n", " lead", "trail ", "\t", "#c", "é漢😀", "null", '","', "\x01", "\x85"]
    df = spark.createDataFrame([(i, t, i / 3, t) for i, t in enumerate(texts)] + [(None, None, None, None)], "i int, a string, d double, b string")
    folder = scratch_folder(spark, "csv")
    write_csv(df.repartition(3), folder, rows_per_file=4)
    assert rows_of(scan_csv(spark, folder, df.schema)) == rows_of(df)
    write_csv(df.limit(0), f"{folder}-none")
    assert scan_csv(spark, f"{folder}-none", df.schema).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_csv_equals_the_clean_tables(spark, data_dir, folder):
    root, run = os.path.join(data_dir, folder), scratch_folder(spark, "csv")
    for name in SHEET_COLUMNS:
        write_csv(read_raw(spark, root, name), f"{run}/landed/{name}")
    report = {r["table_name"]: r for r in jobs.publish_clean_csv(spark, f"{run}/landed", root, f"{run}/out").collect()}
    b = Books(spark, root)
    tables = {"companies": b.master, "sector_mapping": b.master.select("symbol", "sector"), "profitandloss": b.pl, "balancesheet": b.bs,
              "cashflow": b.cf, "analysis": b.parsed_growth, "prosandcons": b.pros_cons,
              "documents": clean.load_report_links(b.raw.report_links, b.master), "dim_year": b.dim_year}
    assert set(report) == set(tables)
    for name, table in tables.items():
        expected = rows_of(table)
        assert rows_of(scan_csv(spark, f"{run}/out/{name}", table.schema)) == expected, name
        assert report[name]["row_count"] == len(expected)
        assert report[name]["null_cells"] == sum(v is None for r in expected for v in r)
        assert report[name]["text_length"] == sum(len(v) for r in expected for v in r if isinstance(v, str))
