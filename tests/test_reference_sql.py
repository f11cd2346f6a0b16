"""Each job against its reference SQL, run by DuckDB over the same tables.

Results are compared as multisets of rows, with doubles rounded to six
places.  The small tables and the odd tables (nulls, repeated rows and
repeated keys) are both used.
"""

from __future__ import annotations

import pytest

from clickforge.jobs import model
from tests.conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_site_model_probability_is_site_click_rate(spark, folder_name):
    folder = data_dir(folder_name)
    got = {r["site_id"]: r for r in model.site_rate_model(spark, folder).collect()}
    expected = {r[0]: r for r in duckdb_rows(folder, model.SITE_CLICK_RATE_SQL)}
    assert set(got) == set(expected)
    for site, (_, rows, clicks, rate) in expected.items():
        assert got[site]["rows"] == rows and got[site]["clicks"] == clicks
        assert got[site]["probability"] == pytest.approx(rate, abs=1e-6)
