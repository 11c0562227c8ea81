"""Loading operating metrics: whole runs or nothing, first write wins."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import SOLAR_METRICS_SQL
from tests.compare import diff_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_metrics_match_reference_sql_and_stay_on_a_rerun(spark, data_dir, tmp_path, folder):
    landing, root = f"{data_dir}/{folder}", str(tmp_path / "warehouse")
    first = jobs.load_solar_metrics(spark, landing, root).collect()
    columns, expected = duckdb_rows(landing, SOLAR_METRICS_SQL)
    assert expected
    assert first[0].__fields__ == ["id", *columns]
    assert not diff_rows([tuple(r)[1:] for r in first], expected)
    assert len({r.id for r in first}) == len(first)
    again = jobs.load_solar_metrics(spark, landing, root).collect()
    assert sorted(again) == sorted(first)
