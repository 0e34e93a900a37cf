"""Raw XML market documents: parsing with ``from_xml`` and extracting their time-series points.

Documents arrive with a default namespace, a prefixed one or none; elements are matched by local
name (``ignoreNamespace``). Parsing is permissive: a payload that is not well-formed XML keeps its
text in the corrupt-record field and yields no series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"

POINT = StructType([StructField("position", StringType()), StructField("quantity", StringType())])
PERIOD = StructType(
    [
        StructField(
            "timeInterval", StructType([StructField("start", StringType()), StructField("end", StringType())])
        ),
        StructField("resolution", StringType()),
        StructField("Point", ArrayType(POINT)),
    ]
)
SERIES = StructType(
    [
        StructField("MktPSRType", StructType([StructField("psrType", StringType())])),
        StructField("Period", ArrayType(PERIOD)),
    ]
)
# The parts of a market document the jobs read; everything else in the payload is skipped.
DOCUMENT_SCHEMA = StructType([StructField("TimeSeries", ArrayType(SERIES)), StructField(CORRUPT, StringType())])

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreNamespace": "true"}

# What may stand before and after the root element: white space, comments, instructions, a document type.
_MISC = r"\s*+(?:(?:<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*>)\s*+)*+"
# Text or another element after the root element; the XML parser itself stops at the root's end tag. An
# element inside the root that has the root's own name would match too; market documents have none.
TRAILING = rf"(?s)^{_MISC}<(?:([^\s/>]++)[^>]*+(?<!/)>.*</\1\s*+>|[^>]*+(?<=/)>)(?!{_MISC}$)"

# Period resolutions and their step in minutes.
RESOLUTION_MINUTES = {"PT60M": 60, "PT15M": 15}


def parse_documents(docs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc`` (parsed struct, NULL for empty or malformed payloads) and ``is_malformed``.

    The parse is the expensive step, and the optimizer would otherwise copy it into every
    expression that reads the parsed struct; passing it through a one-element ``explode`` makes
    it a generator output, evaluated once per document.
    """
    text = F.col(payload)
    present = text.isNotNull() & (F.length(text) > 0)
    parsed = F.when(present, F.from_xml(text, DOCUMENT_SCHEMA, XML_OPTIONS))
    out = docs.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    bad = present & (F.col("_parsed").isNull() | F.col(f"_parsed.{CORRUPT}").isNotNull() | text.rlike(TRAILING))
    return out.select(
        *docs.columns,
        bad.alias("is_malformed"),
        F.when(~bad, F.col("_parsed")).alias("doc"),
    )


def summarize_documents(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Per document: payload present, malformed, series count, first period's interval and points."""
    p = parse_documents(docs)
    series = F.col("doc.TimeSeries")
    first_period = F.try_element_at(F.try_element_at(series, F.lit(1))["Period"], F.lit(1))
    ok = F.col("doc").isNotNull()
    return p.select(
        "doc_id",
        F.coalesce(F.length("payload") > min_length, F.lit(False)).alias("has_payload"),
        "is_malformed",
        F.when(ok, F.coalesce(F.size(series), F.lit(0))).cast("bigint").alias("n_series"),
        first_period["timeInterval"]["start"].alias("interval_start"),
        first_period["timeInterval"]["end"].alias("interval_end"),
        F.when(first_period.isNotNull(), F.coalesce(F.size(first_period["Point"]), F.lit(0)))
        .cast("bigint")
        .alias("n_points"),
    )


def preview_points(docs: DataFrame, limit: int | None = 10) -> DataFrame:
    """Points of the first period of the first series of each document, the first ``limit`` only."""
    # No filter on the parsed column: Catalyst would copy the parse into the filter; exploding a
    # NULL array (malformed, empty or series-less documents) already yields no rows.
    p = parse_documents(docs)
    period = F.try_element_at(F.try_element_at(F.col("doc.TimeSeries"), F.lit(1))["Period"], F.lit(1))
    points = period["Point"] if limit is None else F.slice(period["Point"], 1, limit)
    e = p.select("doc_id", F.posexplode(points).alias("pos", "pt"))
    return e.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("point_index"),
        _trimmed("pt.position").try_cast("bigint").alias("position"),
        _number("pt.quantity").alias("quantity"),
    )


def all_points(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every point of every period of every series, with its instant derived from the period start.

    Columns of the documents named in ``keep`` follow the others.
    """
    p = parse_documents(docs)
    s = p.select(*keep, "doc_id", "area", "document_type", F.posexplode("doc.TimeSeries").alias("si", "series"))
    pr = s.select(
        *keep,
        "doc_id",
        "area",
        "document_type",
        (F.col("si") + 1).cast("int").alias("series_index"),
        _trimmed("series.MktPSRType.psrType").alias("psr_type"),
        F.posexplode("series.Period").alias("pi", "period"),
    )
    pt = pr.select(
        *keep,
        "doc_id",
        "area",
        "document_type",
        "series_index",
        (F.col("pi") + 1).cast("int").alias("period_index"),
        "psr_type",
        F.col("period.timeInterval.start").alias("_start"),
        _trimmed("period.resolution").alias("_res"),
        F.posexplode("period.Point").alias("qi", "pt"),
    )
    position = _trimmed("pt.position").try_cast("bigint")
    step = F.create_map(*[F.lit(x) for kv in RESOLUTION_MINUTES.items() for x in kv])
    minutes = F.try_element_at(step, F.col("_res"))
    start = F.try_to_timestamp(_trimmed("_start"), F.lit("yyyy-MM-dd'T'HH:mm[:ss]X"))
    ts = F.timestamp_seconds(F.unix_seconds(start) + (position - 1) * minutes * 60)
    return pt.select(
        "doc_id",
        "area",
        "document_type",
        "series_index",
        "period_index",
        (F.col("qi") + 1).cast("int").alias("point_index"),
        "psr_type",
        position.alias("position"),
        _number("pt.quantity").alias("quantity"),
        ts.alias("ts"),
        *keep,
    )


def merge_points(points: DataFrame) -> DataFrame:
    """One value per area, document type, production type and instant, from the latest document that holds it.

    ``points`` are those of ``all_points`` with ``received_at``. Of documents received at once the one with
    the larger id counts, and within a document its last point for the instant. A document corrects only the
    instants that it holds. ``n_documents`` tells how many hold this one. A document that is read twice
    counts once, and the order of rows changes nothing.
    """
    key = ["area", "document_type", "psr_type", "ts"]
    place = ["series_index", "period_index", "point_index", "quantity"]
    usable = points.where("ts IS NOT NULL AND quantity IS NOT NULL")
    by_document = usable.groupBy(*key, "doc_id").agg(F.max(F.struct("received_at", "doc_id", *place)).alias("last"))
    merged = by_document.groupBy(*key).agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("n_documents"))
    return merged.select(*key, F.col("last.quantity").alias("value"), "last.doc_id", "n_documents")


def documents_without_points(docs: DataFrame, points: DataFrame) -> DataFrame:
    """Documents that add nothing to a series, each with a reason."""
    used = points.where("ts IS NOT NULL AND quantity IS NOT NULL").select("doc_id").distinct()
    rest = parse_documents(docs.join(used, "doc_id", "left_anti"))
    series = F.coalesce(F.size("doc.TimeSeries"), F.lit(0))
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty")
        .when(F.col("is_malformed"), "malformed")
        .when(series <= 0, "no series")
        .otherwise("no usable point")
    )
    return rest.select("doc_id", "area", "document_type", "received_at", reason.alias("reason"))


def _trimmed(c: str) -> Column:
    return F.trim(F.col(c))


def _number(c: str) -> Column:
    """The text as a double; NULL for what is no decimal number, such as ``NaN`` or ``5d``."""
    return F.when(_trimmed(c).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), _trimmed(c).try_cast("double"))
