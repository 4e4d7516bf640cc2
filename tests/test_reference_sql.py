"""Spark jobs against independently written DuckDB SQL on the small and the odd-rows tables."""

import decimal
import glob
import os

import duckdb
import pytest

from deskmetrics.plans import jobs
from deskmetrics.plans.reference_sql import BY_NAME


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expanded_records_match_field_extraction(spark, data_dir, folder):
    """Field columns come from the data, so the SQL side is built from the discovered field names."""
    from deskmetrics.plans.reference_sql import PAGES_CTE

    location = os.path.join(data_dir, folder)
    wide = jobs.expand_records(spark, location)
    fields = wide.columns[3:]
    assert fields
    extract = ", ".join(f"json_extract_string(record, '$.\"{f}\"')" for f in fields)
    want = _duck(location).execute(f"WITH {PAGES_CTE} SELECT batch_id, page, pos, {extract} FROM objs").fetchall()
    assert _sorted(wide.collect()) == _sorted(want)
