"""Every query with reference SQL returns the same rows as DuckDB running it.

Runs on the small scales and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from compare import diff, duck, normalize, spark_rows
from builders import scale_dir
from tarmac.plans import jobs
from tarmac.plans.sql import load_all

SQL = load_all()
APPROXIMATE = {"approx_log_cardinalities"}
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(set(SQL) - APPROXIMATE))
def test_matches_reference_sql(spark, name, folder):
    path = scale_dir(folder)
    cols, got = spark_rows(getattr(jobs, name)(spark, path))
    ref_cols, want = duck(path, SQL[name])
    assert cols == ref_cols
    d = diff(normalize(got), normalize(want))
    assert not d, d


@pytest.mark.parametrize("folder", FOLDERS)
def test_cardinality_estimates_within_two_percent(spark, folder):
    path = scale_dir(folder)
    _, got = spark_rows(jobs.approx_log_cardinalities(spark, path))
    _, want = duck(path, SQL["approx_log_cardinalities"])
    exact = dict(want)
    assert set(dict(got)) == set(exact)
    for measure, value in got:
        assert abs(value - exact[measure]) <= 0.02 * exact[measure]
