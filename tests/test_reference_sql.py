"""Each query with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_same_rows
from tidewater.plans import devices, offsets, tables, text

SQL_DIR = Path(__file__).resolve().parents[1] / "tidewater" / "plans" / "sql"
MODULES = (text, devices, tables, offsets)
TABLES = ("text_lines", "device_log", "device_last_seen", "consumer_commits")


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _duck(base: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base / (t + '.parquet')}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, tables, sf, name):
    base = tables / sf
    if not base.is_dir():
        pytest.skip(f"no {sf} tables")
    want = _duck(base, (SQL_DIR / f"{name}.sql").read_text())
    got = _job(name)(spark, str(base)).toPandas()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)
