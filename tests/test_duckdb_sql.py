"""Each query with an SQL file beside the plans must return the same rows as that SQL run in DuckDB."""

import math
import os
from pathlib import Path

import duckdb
import pytest

from tallyspark.plans import queries as q

SQL_DIR = Path(q.__file__).parent
TABLES = ["companies", "profitandloss", "balancesheet", "cashflow", "analysis", "prosandcons", "report_links",
          "sector_map", "price_quotes", "dump_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    return v


def _close(a, b):
    """Rows equal, floats within a relative 1e-6 (sums may add in another order)."""
    return len(a) == len(b) and all(
        (u == v) or (isinstance(u, float) and isinstance(v, float) and abs(u - v) <= 1e-6 * max(1.0, abs(u)))
        for u, v in zip(a, b))


@pytest.mark.parametrize("path", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_its_sql(spark, data_dir, path, folder):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    expected = con.execute(path.read_text()).fetchall()
    columns = [c[0] for c in con.description]
    got = getattr(q, path.stem)(spark, root).select(*columns).collect()
    mine = sorted((tuple(map(_norm, r)) for r in got), key=repr)
    theirs = sorted((tuple(map(_norm, r)) for r in expected), key=repr)
    raw_mine = sorted((tuple(r) for r in got), key=lambda r: repr(tuple(map(_norm, r))))
    raw_theirs = sorted((tuple(r) for r in expected), key=lambda r: repr(tuple(map(_norm, r))))
    assert len(mine) == len(theirs)
    assert all(_close(x, y) for x, y in zip(raw_mine, raw_theirs))
