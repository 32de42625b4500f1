"""SQL dump parsing, INSERT export round trip, price ingest and warehouse writes."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir
from tallyspark.sources import prices, sql_dump
from tallyspark.sources.tables import PRICE_QUOTES_SCHEMA
from tallyspark.sources.warehouse import Warehouse


def _lines(spark, text, name="dump.sql"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(text.split("\n"))],
                                 "source_file string, line_no bigint, line string")


# Made-up dump text for the test: strings hold ; ),( '' \\ and a newline escape.
DUMP = """-- export
DROP TABLE IF EXISTS `analysis`;
INSERT INTO `prosandcons` VALUES (1,'AB&C','a;b),(c','it''s'),(2,'X-Y','back\\\\slash','line\\nbreak');
INSERT INTO `prosandcons` (`id`,`company_id`,`pros`,`cons`) VALUES
(3,'Q',NULL,'multi
line');
INSERT INTO `other` VALUES (9,'Z');
INSERT INTO `analysis` VALUES (4,'CUT','10 Years: 5%"""


def test_dump_rows_and_skips(spark):
    rows, report = sql_dump.ingest_sql_dump(_lines(spark, DUMP))
    got = {(r["row_id"], tuple(r["vals"])) for r in rows.collect()}
    assert got == {(1, ("AB&C", "a;b),(c", "it's")), (2, ("X-Y", "back\\slash", "line\nbreak")),
                   (3, ("Q", None, "multi\nline"))}
    rep = report.first()
    assert rep["inserts_read"] == 2 and rep["skipped"] == 4


def test_insert_export_round_trip(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame([("A", True, "it's a \\ test; ),( ok", "MANUAL"), ("B", False, None, "MANUAL"),
                                ("C", True, "two\nlines", "MANUAL")], "symbol string, is_pro boolean, text string, source string")
    lines = sql_dump.export_sql_inserts(df, "fact_pros_cons", ["symbol", "is_pro", "text", "source"])
    text = "\n".join(r["line"] for r in lines.collect())
    rows, _ = sql_dump.parse_inserts(_lines(spark, text), tables=["fact_pros_cons"])
    back = sorted(tuple(r["values"]) for r in rows.collect())
    assert back == [("A", "TRUE", "it's a \\ test; ),( ok", "MANUAL"), ("B", "FALSE", None, "MANUAL"),
                    ("C", "TRUE", "two\nlines", "MANUAL")]


def test_latest_arrival_wins(spark):
    import datetime as dt
    d = dt.date(2020, 1, 1)
    rows = [("AB.NS", d, 10.0, "f1", 1, dt.datetime(2020, 2, 1)), ("AB.NS", d, 12.0, "f2", 1, dt.datetime(2021, 1, 1)),
            ("AB.NS", d, float("nan"), "f3", 1, dt.datetime(2022, 1, 1)), ("AB.NS", d, None, "f4", 1, dt.datetime(2023, 1, 1)),
            ("AB.NS", d, 12.0, "f2", 1, dt.datetime(2021, 1, 1))]
    out = prices.ingest_prices(spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA)).collect()
    assert [(r["symbol"], r["close_price"]) for r in out] == [("AB", 12.0)]


def test_more_quotes_are_dealt_to_more_tasks(spark, monkeypatch):
    import datetime as dt
    monkeypatch.setattr(prices, "QUOTES_A_TASK", 5)
    rows = [("AB.NS", dt.date(2020, month, 1), float(month + sent), f"f{sent}", month, dt.datetime(2021, sent, 1)) for month in range(1, 13) for sent in (1, 2)]
    out = prices.ingest_prices(spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA))
    assert out.rdd.getNumPartitions() == 5
    assert sorted((r["price_date"].month, r["close_price"]) for r in out.collect()) == [(month, month + 2.0) for month in range(1, 13)]


def test_upsert_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    target = spark.createDataFrame([("a", 1.0)], "symbol string, close_price double")
    wh.replace_table("t", target)
    batch = spark.createDataFrame([("a", None), ("b", 3.0)], "symbol string, close_price double")
    wh.upsert("t", batch, ["symbol"])
    wh.upsert("t", batch, ["symbol"])
    assert sorted((r["symbol"], r["close_price"]) for r in wh.read("t").collect()) == [("a", None), ("b", 3.0)]


def test_an_upsert_keeps_no_other_copy_of_its_batch(spark, tmp_path):
    wh, scratch = Warehouse(spark, str(tmp_path / "wh")), Path(checkpoint_dir(spark).removeprefix("file:"))
    wh.replace_table("t", spark.createDataFrame([("a", 1.0), ("c", 2.0)], "symbol string, close_price double"))
    known = set(scratch.iterdir())
    wh.upsert("t", spark.createDataFrame([("a", None), ("b", 3.0)], "symbol string, close_price double"), ["symbol"])
    assert set(scratch.iterdir()) == known
    assert tuple(wh.last_upsert("t").first()) == (2, 2, 3)
    assert sorted((r["symbol"], r["close_price"]) for r in wh.read("t").collect()) == [("a", None), ("b", 3.0), ("c", 2.0)]


def test_an_upsert_that_stops_leaves_the_table_as_it_was(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace_table("t", spark.createDataFrame([("a", 1.0)], "symbol string, close_price double"))
    batch = spark.createDataFrame([("a", 2.0), ("b", 3.0)], "symbol string, close_price double")
    with pytest.raises(AnalysisException):
        wh.upsert("t", batch, ["no_such_key"])
    assert [tuple(r) for r in wh.read("t").collect()] == [("a", 1.0)]
    wh.upsert("t", batch, ["symbol"])
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [("a", 2.0), ("b", 3.0)]


def _xlsx(path, shared, sheet_rows):
    """A minimal workbook: shared strings plus a sheet of (ref, type, value) cells."""
    import zipfile
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    rows = ""
    for r, cells in enumerate(sheet_rows, start=1):
        cs = ""
        for ref, kind, value in cells:
            if kind == "s":
                cs += f'<c r="{ref}{r}" t="s"><v>{value}</v></c>'
            elif kind == "inline":
                cs += f'<c r="{ref}{r}" t="inlineStr"><is><t>{value}</t></is></c>'
            else:
                cs += f'<c r="{ref}{r}"><v>{value}</v></c>'
        rows += f'<row r="{r}">{cs}</row>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{rows}</sheetData></worksheet>')


def test_workbook_rows(spark, tmp_path):
    from tallyspark.sources.workbooks import ingest_workbooks
    # Made-up sheet for the test: banner, header, two data rows with a gap in column B.
    _xlsx(tmp_path / "a.xlsx", ["Banner", "id", "name", "ABC"],
          [[("A", "s", 0)], [("A", "s", 1), ("B", "s", 2)], [("A", "n", 7), ("B", "s", 3)], [("A", "inline", "x"), ("C", "n", "2.5")]])
    rows = ingest_workbooks(spark, str(tmp_path), ["id", "name", "extra"]).orderBy("source_row").collect()
    assert [(r["id"], r["name"], r["extra"], r["source_file"], r["source_row"]) for r in rows] == [
        ("7", "ABC", None, "a.xlsx", 3), ("x", None, "2.5", "a.xlsx", 4)]


def test_insert_lines_are_made_in_parallel_and_written_to_one_file_in_order(spark, tmp_path):
    task = F.udf(lambda i: f"{i} in task {TaskContext.get().partitionId()}")
    sql_dump.write_sql_inserts(spark.range(0, 8, 1, 4).select(task("id").alias("line")), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    assert file.read_text().splitlines() == [f"{i} in task {i // 2}" for i in range(8)]


def test_workbook_rows_are_read_without_holding_the_sheet():
    import io
    import tracemalloc
    import zipfile

    from tallyspark.sources.workbooks import read_sheet_rows
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="C{r}" t="inlineStr"><is><t>x</t></is></c></row>' for r in range(1, 10001))
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>')
    tracemalloc.start()
    count = sum(cells == [str(number), None, "x"] for number, cells in read_sheet_rows(file.getvalue()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 10000 and peak < 3_000_000
