"""Inputs shared by the jobs: clean landed trips and valid topic trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.conform import conform_messages
from tripflow.operators.dedupe import clean_trips, earliest_delivery
from tripflow.session import ensure_utc
from tripflow.sources import tables


COORDS = ["start_lat", "start_lon", "end_lat", "end_lon"]


def clean_history(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Landed trips, one per trip_id (latest landing), with end known and 10-60 minutes.

    ``columns`` names the columns the job needs besides trip_id and the
    times; only those are read from storage, and ties between differing
    copies are broken on them (in table order).  None keeps every column.
    """
    ensure_utc(spark)
    h = tables.trip_history(spark, root)
    if columns is not None:
        need = {"trip_id", "start_time", "end_time", "ingested_at", *columns}
        h = h.select(*[c for c in h.columns if c in need])
    return clean_trips(h)


def conformed_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every topic row decoded and typed, with its publish time and reject reason."""
    ensure_utc(spark)
    return conform_messages(tables.ride_messages(spark, root), keep=("topic", "partition", "offset", "timestamp", "value"))


def valid_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid topic records (copies of a record still repeated)."""
    return conformed_topic(spark, root).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def topic_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip_id among valid topic records: the earliest delivery."""
    return earliest_delivery(valid_topic_records(spark, root).drop("value"))
