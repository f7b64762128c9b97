"""Small hand-built logs for tests."""

from __future__ import annotations

import datetime as dt
import os

from tarmac.plans.schema import FLIGHT_LOG_SCHEMA, ORDER_LOG_SCHEMA

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hhmm: str | None):
    if hhmm is None:
        return None
    h, m = hhmm.split(":")
    return DAY + dt.timedelta(hours=int(h), minutes=int(m))


def flights_df(spark, rows):
    """rows: (k, seq, deleted, FLA, KKN, KNR, LSK, SAA, STT 'hh:mm')"""
    data = [(seq, k, deleted, DAY, fla, kkn, knr, lsk, saa, at(stt))
            for k, seq, deleted, fla, kkn, knr, lsk, saa, stt in rows]
    return spark.createDataFrame(data, FLIGHT_LOG_SCHEMA)


def orders_df(spark, rows):
    """rows: (k, seq, FLA, KKN, KNR, LSK, SAA, STT 'hh:mm')"""
    data = [(seq, k, DAY, fla, kkn, knr, lsk, saa, at(stt)) for k, seq, fla, kkn, knr, lsk, saa, stt in rows]
    return spark.createDataFrame(data, ORDER_LOG_SCHEMA)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)
