"""The flight logs of one installation: a folder with one Parquet table each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.schema import FLIGHT_LOG_SCHEMA, MESSAGE_SCHEMA, ORDER_LOG_SCHEMA, REQUEST_SCHEMA
from tarmac.session import ensure_utc
from tarmac.sources.logs import read_log

TABLE_SCHEMAS = {
    "flights": FLIGHT_LOG_SCHEMA,
    "flight_orders": ORDER_LOG_SCHEMA,
    "flight_messages": MESSAGE_SCHEMA,
    "lookup_requests": REQUEST_SCHEMA,
}


@dataclass(frozen=True)
class FlightTables:
    """Paths of the four tables, read lazily with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_log(self.spark, self.path(name), TABLE_SCHEMAS[name])

    @property
    def flights(self) -> DataFrame:
        return self.read("flights")

    @property
    def flight_orders(self) -> DataFrame:
        return self.read("flight_orders")

    @property
    def flight_messages(self) -> DataFrame:
        return self.read("flight_messages")

    @property
    def lookup_requests(self) -> DataFrame:
        return self.read("lookup_requests")


def open_tables(spark: SparkSession, folder: str) -> FlightTables:
    ensure_utc(spark)
    return FlightTables(spark, folder)
