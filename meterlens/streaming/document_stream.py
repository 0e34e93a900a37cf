"""Extracting points from market documents as they arrive, exactly once across restarts.

The stream reads landed document files, parses each payload with ``from_xml`` (stateless, so no
watermark is needed) and appends the points to a Parquet file sink. The sink commits every
micro-batch in its metadata log together with the checkpointed source offsets, so a restart
neither loses nor repeats points, and readers of the sink folder see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.documents import all_points
from meterlens.sources.tables import read_table

DOCUMENT_COLUMNS = "doc_id bigint, area string, document_type string, received_at timestamp, payload string"


def run_document_points(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 1) -> None:
    """Process every landed document file not yet processed into the points sink, then stop."""
    docs = spark.readStream.schema(DOCUMENT_COLUMNS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    query = (
        all_points(docs)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", sink_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def document_points(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed points in the sink."""
    return spark.read.parquet(sink_dir)


def landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed document table, in the column layout the stream expects."""
    return read_table(spark, root, "market_documents").select("doc_id", "area", "document_type", "received_at", "payload")
