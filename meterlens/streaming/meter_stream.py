"""Continuous staging of meter deliveries with Structured Streaming.

Landed delivery files are read as a file stream. Every micro-batch is handled in ``foreachBatch``:

1. deliveries more than ``late_hours`` after their hour (wall clock read as Europe/Berlin) are set aside in
   the late-rows table;
2. the other deliveries are merged with the current readings of the days they belong to;
3. the staged rows, daily metrics and area hours of these days are computed again, and those of the next day
   on which one of the plants has a reading, since its first output depends on the reading before. Each
   plant's last reading of an earlier day is carried in from a table with one row per plant and day.

A batch writes the days it changes to one new folder for each table, not to one for each day, which would need many
small files. The current readings are stored with their staged columns, so the staged table uses the same files for
every day after the cutoff. A commit record, written last, makes them the newest copies of these days; readers leave
out the days of a folder that a later batch has written again. Since deliveries count for ``late_hours`` only, few
later batches have to read a folder. Nothing that a reader uses is ever replaced or removed: wherever a run stops, the
tables are those of the last committed batch, and a replayed batch is either known as committed or written again to a
new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterlens.functions import wallclock_seconds, wallclock_to_instant
from meterlens.operators.metrics import area_hourly_output, daily_metrics
from meterlens.operators.readings import current_readings, parse_meter_rows
from meterlens.operators.staging import DEFAULT_CUTOFF, STAGED_COLUMNS, stage_readings
from meterlens.sources.meter import LANDED_SCHEMA, RAW_SCHEMA

#: One row for each part (a day, or a batch for late rows) of a table that a batch wrote.
COMMIT_SCHEMA = "batch_id long, name string, part string, path string"

#: A plant's last reading of a day.
LAST_SCHEMA = StructType([RAW_SCHEMA[name] for name in ("plant", "ts", "reading")])

#: Columns of the current readings beside the staged ones.
KEPT = ("area", "received_at", "shares_hour", "ends_day")

LATE_HOURS = 48.0

CACHE_COMPRESSION = "spark.sql.inMemoryColumnarStorage.compressed"


def delay_hours(ts: str = "ts", received_at: str = "received_at") -> Column:
    """Hours between a delivery's wall-clock hour (read as Europe/Berlin) and its arrival."""
    return (F.unix_micros(received_at) - F.unix_micros(wallclock_to_instant(ts))) / 3.6e9


class MeterStream:
    """State tables and the micro-batch handler of the streaming stage.

    ``state_dir`` holds the folders that batches wrote, the commit records and the stream's checkpoint; on a cluster it
    lies on shared storage.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, late_hours: float = LATE_HOURS, cutoff: str | None = DEFAULT_CUTOFF
    ):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.late_hours = late_hours
        self.cutoff = cutoff

    # -- state -------------------------------------------------------------------------------
    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.state}/commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _newest(self, name: str) -> dict[str, str]:
        """The folder with the newest committed copy of each part of a table."""
        parts = self._commits().where(F.col("name") == name).groupBy("part")
        return {row.part: row.path for row in parts.agg(F.max_by("path", "batch_id").alias("path")).collect()}

    def _read(self, paths: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _read_parts(self, parts: dict[str, str], schema: StructType, part: Column) -> DataFrame:
        """The rows of these parts, each from its own folder only: a folder may hold older copies of other parts."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        layout = StructType([*schema, StructField("copy", StringType())])
        reader = self.spark.read.schema(layout).option("basePath", f"{self.state}/copies")
        newest = [(path.rpartition("copy=")[2], name) for name, path in parts.items()]
        newest = self.spark.createDataFrame(newest, "copy string, part string")
        newest = newest.select(F.col("copy").alias("newest"), F.to_date("part").alias("day"))
        same = (F.col("copy") == F.col("newest")) & (part == F.col("day"))
        return reader.parquet(*sorted(set(parts.values()))).join(F.broadcast(newest), same, "left_semi").drop("copy")

    def _write(self, df: DataFrame, run: str, name: str, parts: Iterable[str]) -> dict[str, str]:
        """Write a table's changed parts to one folder and return the folder of each."""
        path = f"{self.state}/copies/copy={run}-{name}"
        df.write.parquet(path)
        return dict.fromkeys(parts, path)

    def _commit(self, batch_id: int, written: dict[str, dict[str, str]]) -> None:
        rows = [(batch_id, name, part, path) for name, parts in written.items() for part, path in parts.items()]
        record = self.spark.createDataFrame(rows or [(batch_id, None, None, None)], COMMIT_SCHEMA)
        # One file, so that the record is there as a whole or not at all.
        record.coalesce(1).write.mode("append").parquet(f"{self.state}/commits")

    # -- micro-batch -------------------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return
        # Kept for the batch, so that its files are read and parsed once. Compressing what is read only a few times
        # would take longer than parsing it.
        conf = batch.sparkSession.conf
        compressed = conf.get(CACHE_COMPRESSION)
        conf.set(CACHE_COMPRESSION, "false")
        tagged = parse_meter_rows(batch).withColumn("delay_hours", delay_hours()).persist()
        try:
            self._commit(batch_id, self._update(tagged, batch_id))
        finally:
            tagged.unpersist()
            conf.set(CACHE_COMPRESSION, compressed)

    def _update(self, tagged: DataFrame, batch_id: int) -> dict[str, dict[str, str]]:
        """Write what a batch changes and return the folder of each part by table."""
        run = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        day = F.to_date("ts")
        late = tagged.where(F.col("delay_hours") > self.late_hours)
        written = {"late": self._write(late, run, "late", [str(batch_id)])}

        on_time = tagged.where(~(F.col("delay_hours") > self.late_hours)).drop("delay_hours")
        touched = {str(row.day) for row in on_time.select(day.alias("day")).distinct().collect()}
        if not touched:
            return written
        current, last = self._newest("current"), self._newest("last")
        days = touched | self._following(on_time, touched, last)
        before = self._read_parts({d: current[d] for d in days if d in current}, RAW_SCHEMA, day)
        rows = before.unionByName(on_time).unionByName(self._carried(days, last), allowMissingColumns=True)
        # Dealt by plant once, so that merging, sorting and differencing need no further shuffle.
        merged = self._flag_neighbours(current_readings(rows.repartition("plant")))
        latest = F.lit(max(touched | set(current))).cast("date")
        staged = stage_readings(merged, after=None, last_day=latest, keep=KEPT).where(day.isin(*days))
        written["current"] = self._write(staged, run, "current", days)

        merged = self._read(list(set(written["current"].values())), staged.schema)
        written["staged"] = self._staged_days(merged, written["current"], run)
        staged = self._after_cutoff(merged)
        hours = staged.withColumn("ts", F.window("ts", "1 hour").start)
        # Only plants with several readings in an hour have to be told apart.
        n_plants = F.count_if(~F.col("shares_hour")) + F.count_distinct(F.when(F.col("shares_hour"), F.col("plant")))
        derived = {
            "last": merged.where("ends_day").select("plant", "ts", "reading"),
            "daily": daily_metrics(staged),
            "area_hourly": area_hourly_output(hours, n_plants),
        }
        # Written side by side, so that the end of one write leaves no core idle.
        with ThreadPoolExecutor(len(derived)) as pool:
            writes = {name: pool.submit(self._write, df, run, name, days) for name, df in derived.items()}
            return written | {name: write.result() for name, write in writes.items()}

    def _after_cutoff(self, rows: DataFrame) -> DataFrame:
        return rows if self.cutoff is None else rows.where(F.col("ts") > F.lit(self.cutoff).cast("timestamp_ntz"))

    def _staged_days(self, merged: DataFrame, current: dict[str, str], run: str) -> dict[str, str]:
        """The staged table's folder of each day.

        The current readings are written with their staged columns, so a day after the cutoff is not written again.
        """
        if self.cutoff is None:
            return current
        cutoff_day = str(self.spark.sql("SELECT CAST(:cutoff AS DATE)", {"cutoff": self.cutoff}).first()[0])
        whole = {d: path for d, path in current.items() if d > cutoff_day}
        if cutoff_day not in current:
            return whole
        rows = self._after_cutoff(merged.where(F.to_date("ts") == F.lit(cutoff_day).cast("date")))
        return whole | self._write(rows.select(*STAGED_COLUMNS, "area"), run, "staged", [cutoff_day])

    def _following(self, on_time: DataFrame, touched: set[str], last: dict[str, str]) -> set[str]:
        """The other days on which a plant has its next reading after a day with deliveries."""
        later = [d for d in last if d > min(touched)]
        if touched.issuperset(later):
            return set()
        day = F.to_date("ts").alias("day")
        known = self._read_parts({d: last[d] for d in later}, LAST_SCHEMA, day)
        known = known.select("plant", day, F.lit(False).alias("delivered"))
        plant_days = known.unionByName(on_time.select("plant", day, F.lit(True).alias("delivered")))
        plant_days = plant_days.groupBy("plant", "day").agg(F.max("delivered").alias("delivered"))
        following = F.lead("day").over(Window.partitionBy("plant").orderBy("day"))
        found = plant_days.withColumn("following", following).where("delivered AND following IS NOT NULL")
        return {str(row.following) for row in found.select("following").distinct().collect()} - touched

    def _carried(self, days: set[str], last: dict[str, str]) -> DataFrame:
        """Each plant's last reading before every run of consecutive ``days``."""
        starts = [d for d in sorted(days) if str(dt.date.fromisoformat(d) - dt.timedelta(days=1)) not in days]
        kept = {d: path for d, path in last.items() if d not in days and d < starts[-1]}
        earlier = self._read_parts(kept, LAST_SCHEMA, F.to_date("ts"))
        runs_before = sum(((F.col("ts") >= F.lit(d).cast("timestamp_ntz")).cast("int") for d in starts), F.lit(0))
        latest = earlier.groupBy("plant", runs_before).agg(F.max("ts").alias("ts"), F.max_by("reading", "ts").alias("reading"))
        return latest.select("plant", "ts", "reading")

    def _flag_neighbours(self, readings: DataFrame) -> DataFrame:
        """Add ``shares_hour``: the plant has another reading within the same hour; and ``ends_day``: none later that day."""
        hour, by_time = F.floor(wallclock_seconds("ts") / 3600), Window.partitionBy("plant").orderBy("ts")
        before, after = F.lag(hour).over(by_time), F.lead(hour).over(by_time)
        return readings.withColumns({
            "shares_hour": F.coalesce((before == hour) | (after == hour), F.lit(False)),
            "ends_day": F.coalesce(F.floor(after / 24) > F.floor(hour / 24), F.lit(True)),
        })

    # -- running -----------------------------------------------------------------------------
    def run(self, source_dir: str, max_files_per_trigger: int = 1) -> None:
        """Process every landed file not yet processed, then stop (restartable from the checkpoint)."""
        stream = (
            self.spark.readStream.schema(LANDED_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir)
        )
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.state}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # -- results -----------------------------------------------------------------------------
    def _staged(self) -> DataFrame:
        layout = stage_readings(self.spark.createDataFrame([], RAW_SCHEMA), keep=("area",)).schema
        return self._read_parts(self._newest("staged"), layout, F.to_date("ts"))

    def staged(self) -> DataFrame:
        """The staged table, with the last-day flag taken over all plants."""
        latest = F.lit(max(self._newest("current"), default=None)).cast("date")
        return self._staged().withColumn("is_last_day", F.to_date("ts") == latest).select(*STAGED_COLUMNS)

    def late_rows(self) -> DataFrame:
        """Deliveries that came too late, with their delay in hours."""
        layout = self.spark.createDataFrame([], RAW_SCHEMA).withColumn("delay_hours", F.lit(None).cast("double")).schema
        return self._read(list(self._newest("late").values()), layout)

    def daily(self) -> DataFrame:
        return self._read_parts(self._newest("daily"), daily_metrics(self._staged()).schema, F.col("date"))

    def alerts(self) -> DataFrame:
        """Staged rows whose output is above the peak threshold."""
        return self._staged().where(F.col("is_peak")).select("plant", "ts", "area", "output")

    def area_hourly(self) -> DataFrame:
        layout = area_hourly_output(self._staged()).schema
        return self._read_parts(self._newest("area_hourly"), layout, F.to_date("ts"))
