"""Cleaning of growth cells, cash flows, texts and links, and the tables built beside them, on made-up sheet rows."""

import numpy as np
from small_books import small_books, values

from tallyspark.operators import clean, clustering, serving, similarity
from tallyspark.session import scratch_folder
from tallyspark.sources.warehouse import Warehouse

LINEAGE = ", source_file string, source_row bigint"


def sheet(spark, columns, rows):
    """Text columns, each row landed after the one before."""
    return spark.createDataFrame([(*r, "f.xlsx", i) for i, r in enumerate(rows)], ", ".join(f"{c} string" for c in columns.split()) + LINEAGE)


def test_growth_cells(spark):
    raw = sheet(spark, "company_id compounded_sales_growth compounded_profit_growth stock_price_cagr roe", [
        (" a ", "TTM: 43%", "TTM: 18%", "1 Year: -2%", "Last Year: 12%"), ("A", "10 Years:     11%", None, "x", "nan"), ("A", "10 years: 12.5 %", "5 Years: 1%", "NULL", ""),
        ("A", "soon: 3%", "3 YEAR: 4%", None, None), ("A", "Last: 1%", None, None, "Last Year: 2%"), (None, "TTM: 1%", None, None, None)])
    assert values(clean.parse_growth_metrics(raw)) == [("A", "10Y", 12.5, 1.0, None, None), ("A", "3Y", 3.0, 4.0, None, None), ("A", "TTM", 43.0, 18.0, -2.0, 12.0)]


def test_free_cash_flow_is_never_null(spark):
    raw = sheet(spark, "company_id year operating_activity investing_activity financing_activity net_cash_flow", [
        ("a", "Mar 2023", "10.5", "-4", None, "x"), ("a", "Mar 2024", "1,000", " nan ", "2", "3"), ("a", "2022", None, "-3", None, None)])
    assert values(clean.clean_cash_flow(raw), "year_label", "operating_activity", "free_cash_flow") == [("Mar 2022", None, -3.0), ("Mar 2023", 10.5, 6.5), ("Mar 2024", None, 0.0)]


def test_texts_and_links_keep_repeats(spark):
    raw = sheet(spark, "company_id pros cons", [("a", "\n it's \\ good ", "nan"), ("a", None, "bad, \"very\""), ("a", None, "bad, \"very\""), (" ", "lost", "lost"), ("b", "", " NULL ")])
    assert values(clean.unpivot_pros_cons(raw)) == sorted([("A", False, 'bad, "very"', "MANUAL")] * 2 + [("A", True, "it's \\ good", "MANUAL")], key=repr)
    links = sheet(spark, "company_id year annual_report_url", [("a ", " FY2023 ", None), ("A", "2023", " http://a.example/r "), ("A", "2023", " http://a.example/r "), ("Z", "2023", "x")])
    assert values(clean.load_report_links(links, small_books(spark)[0])) == [("A", "2023", "http://a.example/r")] * 2 + [("A", "FY2023", None)]


def test_known_sectors_keep_their_ids(spark):
    sectors = lambda *names: spark.createDataFrame([(n,) for n in names], "sector string")
    first = clean.build_sector_dim(sectors("b", "B", "b", "Other"))
    assert values(first) == [(1, "B"), (2, "Other"), (3, "b")]
    assert values(clean.build_sector_dim(sectors("a", "C", "b"), first)) == [(1, "B"), (2, "Other"), (3, "b"), (4, "C"), (5, "a")]
    assert values(clean.health_bands(spark), "label_name", "min_score", "max_score") == [
        ("AVERAGE", 50.0, 70.0), ("EXCELLENT", 85.0, 100.0), ("GOOD", 70.0, 85.0), ("POOR", 0.0, 35.0), ("WEAK", 35.0, 50.0)]


def test_insert_if_absent_leaves_known_keys(spark):
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    rows = lambda *r: spark.createDataFrame(list(r), "sector_id int, sector_name string")
    wh.replace_table("dim_sector", rows((1, "X")))
    for _ in range(2):
        wh.insert_if_absent("dim_sector", rows((9, "X"), (2, "Y")), ["sector_name"])
    assert values(wh.read("dim_sector")) == [(1, "X"), (2, "Y")]


def test_features_are_standardised_means(spark):
    master, pl, bs, cf = small_books(spark)
    parsed = spark.createDataFrame([("A", "3Y", 4.0), ("A", "10Y", 99.0), ("B", "3Y", 8.0)], "symbol string, period string, compounded_sales_growth_pct double")
    got = {r[0]: r[1] for r in similarity.company_features(pl, bs, cf, parsed, master, "peer").collect()}
    # A, B, C, Z in the order of the features; gaps hold the median of the others
    table = np.array([[25, 10, 40, 99], [13 / 3, 40, 10, 99], [150, 0, 70, 99], [0.25, 2.5, 0.8, 500], [0.275, 0.2, 0.5, 2], [27, 10, 16, 9999], [2, 0, 4, 9999],
                      [4, 8, 6, 6], [10, 20, 15, 15], [3.5, 1, 2.5, 0.5]], dtype=float).T
    expected = (table - table.mean(axis=0)) / table.std(axis=0)
    assert set(got) == set("ABCZ") and np.allclose([got[s] for s in "ABCZ"], expected)
    assert np.allclose(similarity.standardize(master.filter("symbol = 'A'"), ["roe_percentage"]).first()["features"], [0.0])


def test_profiles_list_manual_texts_first(spark):
    master = small_books(spark)[0].filter("symbol in ('A', 'D')")
    scores = spark.createDataFrame([("A", 71.0, "GOOD")], "symbol string, overall_score double, health_label string")
    manual = clean.unpivot_pros_cons(sheet(spark, "company_id pros cons", [("A", "p1", "c1"), ("A", "p2", None), ("A", "p3", None), ("A", "p4", None)]), keep_order=True)
    machine = spark.createDataFrame([("A", True, "r7", "R7"), ("A", True, "r2", "R2"), ("A", False, "r10", "R10"), ("A", False, "r9", "R9")],
                                    "symbol string, is_pro boolean, message string, rule string")
    peers = spark.createDataFrame([("A", 2, "D", 0.5), ("A", 1, "Z", 0.9)], "symbol string, peer_rank int, peer_symbol string, similarity_score double")
    got = {r["symbol"]: tuple(r)[3:] for r in serving.company_profile(master, scores, manual, machine, peers).collect()}
    assert got == {"A": (71.0, "GOOD", ["p1", "p2", "p3", "p4", "r2"], ["c1", "r9", "r10"], [(2, "D", 0.5)]), "D": (None, None, [], [], [])}


def test_cluster_profiles_are_means(spark):
    names = similarity.PRESETS["cluster"]
    features = spark.createDataFrame([(s, *[x] * len(names)) for s, x in (("A", 1.0), ("B", 2.005), ("C", 7.0))], "symbol string, " + ", ".join(f"{n} double" for n in names))
    clusters = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1)], "symbol string, cluster int")
    got = values(clustering.cluster_profiles(features, clusters, None, {1: "Far"}).filter("feature = 'opm_pct'"))
    assert got == [(0, "Cluster 0", 2, "opm_pct", 1.5), (1, "Far", 1, "opm_pct", 7.0)]
