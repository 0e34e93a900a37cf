"""Merging meter deliveries into a keyed readings table, batch after batch, with restartable progress.

The target table is divided by day. A batch reads only the days that its readings belong to, merges them with
its rows under the delivery rule (later ``received_at`` wins, then the larger reading, a value before NULL)
and writes them to a folder of its own, so its cost does not grow with the history. A commit record then names
that folder as the newest copy of those days. Nothing that a reader uses is ever replaced, so wherever a run stops, the table
is that of the last committed batch, and a restart goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators.readings import current_readings, parse_meter_rows
from meterlens.session import scratch_dir
from meterlens.sources.meter import RAW_SCHEMA
from meterlens.sources.tables import read_table

COMMIT_SCHEMA = "position int, batch_id long, day string"


class KeyedReadings:
    """A keyed (plant, ts) readings table under ``path`` with a log of committed batches.

    A merge writes the rows of a day to at most ``buckets`` files.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _commits(self) -> DataFrame:
        try:
            reader = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True)
            return reader.parquet(f"{self.path}/commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed(self) -> set[int]:
        """Batch ids already merged."""
        return {row.batch_id for row in self._commits().select("batch_id").distinct().collect()}

    def table(self, days: list[str] | None = None) -> DataFrame:
        """The current readings, of the given days only where they are named."""
        newest = self._commits().where("day is not null").groupBy("day").agg(F.max("position").alias("position"))
        folders = [
            f"{self.path}/merges/{row.position}/day={row.day}" for row in newest.collect() if days is None or row.day in days
        ]
        return self.spark.read.schema(RAW_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], RAW_SCHEMA)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge typed rows (``plant, ts, reading, area, received_at``) as batch ``batch_id``."""
        position = (self._commits().agg(F.max("position")).first()[0] or 0) + 1
        new = rows.select(*RAW_SCHEMA.names)
        day = F.to_date("ts").cast("string")
        touched = [row.day for row in new.select(day.alias("day")).distinct().collect()]
        if touched:
            merged = current_readings(self.table(touched).unionByName(new)).withColumn("day", day)
            merged.coalesce(self.buckets).write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/merges/{position}")
        self._commit(position, batch_id, touched)

    def _commit(self, position: int, batch_id: int, touched: list[str]) -> None:
        record = self.spark.createDataFrame([(position, batch_id, day) for day in touched or [None]], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commits/{position}")

    def run(self, batches: Iterable[tuple[int, DataFrame]]) -> None:
        """Merge every batch not yet committed, in the given order."""
        done = self.committed()
        for batch_id, rows in batches:
            if batch_id not in done:
                self.upsert(rows, batch_id)


def arrival_batches(parsed: DataFrame, hours: int = 24) -> list[tuple[int, DataFrame]]:
    """Split deliveries into consecutive ``received_at`` windows of ``hours``; ids count from the first.

    Only the first and last arrival are fetched to the driver. Each batch is a range of arrival times, which
    the Parquet scan uses to skip row groups.
    """
    lo, hi = parsed.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    step = hours * 3600
    first = int(lo.timestamp()) // step
    last = int(hi.timestamp()) // step
    start = [F.timestamp_seconds(F.lit(i * step)) for i in range(first, last + 2)]
    arrived = F.col("received_at")
    return [(i, parsed.where((arrived >= start[i]) & (arrived < start[i + 1]))) for i in range(last - first + 1)]


def upsert_readings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed deliveries week by week of arrival into a keyed table and return the final table.

    The run is stopped after half of the batches and started again over the same progress log, as a
    restarted job would be.
    """
    target = scratch_dir(spark, "upsert_readings")
    batches = arrival_batches(parse_meter_rows(read_table(spark, root, "meter_readings")), hours=7 * 24)
    half = len(batches) // 2
    KeyedReadings(spark, target, buckets=16).run(batches[:half])
    restarted = KeyedReadings(spark, target, buckets=16)
    restarted.run(batches)
    return restarted.table()
