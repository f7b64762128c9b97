"""Plan shape: the batch fold and the turnaround view stay in the JVM and
shuffle once per key they group by."""

import re

from builders import flights_df, orders_df
from test_golden import FLIGHTS, ORDERS
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_turnarounds_shuffle_twice_and_run_no_python(spark):
    pairs = rs.turnarounds(ws.flight_history(flights_df(spark, FLIGHTS), orders_df(spark, ORDERS)))
    text = plan(pairs)
    assert "Python" not in text
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2


def test_validation_is_a_filter_on_the_scan(spark, tmp_path):
    path = str(tmp_path / "orders")
    orders_df(spark, ORDERS).write.parquet(path)
    from tarmac.plans.schema import ORDER_LOG_SCHEMA
    orders = spark.read.schema(ORDER_LOG_SCHEMA).parquet(path)
    text = ws.valid_orders(orders)._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(KNR)" in text.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "Python" not in text
