"""Headed text files in layouts of their senders.

Columns are bound by each file's own header, so files with different orders of columns can lie in one
folder, and nothing is guessed from the names of folders.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions import nan_to_null, parse_offset_instant, parse_wallclock

#: Quotation marks around names in a header, and the mark of the encoding that may come first in a file.
MARKS = '"\ufeff'
#: Columns of meter files and what they hold.
METER_COLUMNS = {"Timestamp": "ts_text", "Kraftwerk": "plant", "Zaehlerstand": "reading"}
#: Columns of market files by kind of series.
MARKET_COLUMNS = {
    "price": {"timestamp": "ts_text", "price_eur_mwh": "value", "area": "area"},
    "load": {"timestamp": "ts_text", "load_mw": "value", "area": "area"},
    "generation": {"timestamp": "ts_text", "generation_mw": "value", "area": "area", "psr_type": "psr_type"},
}


def read_headed(spark: SparkSession, path: str, columns: dict[str, str], sep: str = ",") -> DataFrame:
    """All lines of the files under ``path``, at any depth, as text in the columns named by ``columns``.

    ``columns`` maps names in the headers to new names; other columns are left out. Text is kept exactly,
    blanks at its ends included, and an empty field is NULL. A file whose header lacks a column fails the read.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).where("_metadata.file_block_start = 0")
    names = F.split(F.translate("value", MARKS, ""), sep)
    is_header = F.forall(F.array(*map(F.lit, columns)), lambda name: F.array_contains(names, name))
    headers = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.max(F.when(is_header, F.col("value"))).alias("header"))
    # Files, not lines, are listed here, as Spark lists them to read them.
    layouts = defaultdict(list)
    for row in headers.collect():
        if row.header is None:
            raise ValueError(f"{row.file} has no header with the columns {list(columns)}")
        layouts[tuple(row.header.translate(str.maketrans("", "", MARKS)).split(sep))].append(unquote(row.file))
    parts = []
    for names, files in sorted(layouts.items()):
        schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
        rows = spark.read.schema(schema).options(header=True, sep=sep, enforceSchema=True).csv(files)
        parts.append(rows.select(*(F.col(f"c{names.index(name)}").alias(new) for name, new in columns.items())))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{new} string" for new in columns.values()))
    return reduce(DataFrame.unionAll, parts)


def meter_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of meter files with ``ts`` and ``reading``; ``reason`` is set where the time doesn't parse."""
    lines = read_headed(spark, path, METER_COLUMNS, ";").withColumn("ts", parse_wallclock("ts_text"))
    reason = F.when(F.col("ts").isNull(), "bad_timestamp")
    return lines.withColumn("reading", nan_to_null(F.col("reading").try_cast("double"))).withColumn("reason", reason)


def highest_readings(lines: DataFrame) -> DataFrame:
    """One row per plant and hour with its highest reading and the number of its lines.

    The files don't say when a reading arrived, so no line can be told to correct another.
    """
    return lines.groupBy("plant", "ts").agg(F.max("reading").alias("reading"), F.count(F.lit(1)).alias("n_lines"))


def market_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """All lines of market files of one ``kind`` with ``ts`` and ``value``; ``reason`` is set where one doesn't parse."""
    lines = read_headed(spark, path, MARKET_COLUMNS[kind])
    if "psr_type" not in lines.columns:
        lines = lines.withColumn("psr_type", F.lit(None).cast("string"))
    value = F.col("value").try_cast("double")
    return lines.select(
        F.lit(kind).alias("kind"),
        "area",
        "psr_type",
        "ts_text",
        parse_offset_instant("ts_text").alias("ts"),
        value.alias("value"),
        F.when(parse_offset_instant("ts_text").isNull(), "bad_timestamp")
        .when(F.col("value").isNotNull() & value.isNull(), "bad_value")
        .alias("reason"),
    )
