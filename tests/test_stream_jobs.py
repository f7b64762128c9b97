"""Each streaming job, replayed over the logs with restarts, returns the rows
of its batch form."""

import pytest

from compare import diff, normalize, spark_rows
from tarmac.operators.views import pair_history


def test_sides_from_earlier_batches_count_but_give_no_change(spark):
    rows = [(7, 3, "L", "a", False), (7, 5, "S", "b", True), (7, 5, "S", "b", True), (7, 6, "L", None, True), (8, 4, "L", "c", False)]
    fed = spark.createDataFrame(rows, "KKN long, seq long, LSK string, FLA string, fresh boolean")
    changes = pair_history(fed, "KKN", "LSK", ["L", "S"], ["FLA"], fresh="fresh").select("seq", "FLA_L", "FLA_S")
    assert sorted(tuple(r) for r in changes.collect()) == [(5, "a", "b"), (6, "a", "b")]
