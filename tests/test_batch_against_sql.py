"""Every batch job equals its SQL statement, on the regular export and on the
export with odd rows (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import batch, batch_sql
from tests.compare import diff, duckdb_rows, spark_rows

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(batch_sql.BY_JOB))
def test_job_matches_sql(spark, data_dir, job, scale):
    source = f"{data_dir}/{scale}"
    df = getattr(batch, job)(spark, source)
    got = spark_rows(df)
    want = duckdb_rows(batch_sql.BY_JOB[job], source)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_dollar_revenue_matches_sql(spark, data_dir, scale):
    """Converted amounts are sums of DOUBLE products, so their last digits depend on row order."""
    source = f"{data_dir}/{scale}"
    got, want = ({row[:3]: row[3:] for row in rows} for rows in (
        spark_rows(batch.currency_normalized_revenue(spark, source)),
        duckdb_rows(batch_sql.CURRENCY_NORMALIZED_REVENUE, source)))
    assert got.keys() == want.keys()
    for key, (dollars, *counts) in want.items():
        assert got[key][1:] == tuple(counts)
        assert got[key][0] == (None if dollars is None else pytest.approx(dollars, rel=1e-9, abs=1e-5))
