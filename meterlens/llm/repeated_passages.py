"""Passages that occur more than once anywhere in a corpus, byte for byte, found as in a suffix array.

Only the first bytes of the suffixes matter here, as many as a passage must have. Two steps keep what has
to be sorted small. First, suffixes are looked up at places of a difference cover only: whatever the
distance between two copies, within ``CYCLE`` bytes both have a covered place. Then, all suffixes ahead
of a covered place that recurs are sorted at full depth. Either way the suffixes are dealt into buckets
of their order, and one bucket is sorted at a time, so memory is bounded by the size of a bucket. The
order is that of 64-bit fingerprints, in which equal passages stand side by side as they do in letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import ODD, materialise, mix, once_each, read, runs, small, text_chunks

#: Bytes that a passage must have at least.
LEAST_BYTES = 200
#: A difference cover: every number is, modulo ``CYCLE``, the difference of two of these places.
COVER = [0, 1, 6, 22, 33, 40, 50, 59, 63, 88, 119, 131]
CYCLE = 133
#: Suffixes in a bucket, about, and the most buckets.
BUCKET = 1 << 18
BUCKETS = 1 << 17
#: Bytes of text and suffixes that a task gathers before it deals them into buckets.
GATHERED_BYTES = 1 << 25
GATHERED = 1 << 20
#: Places whose fingerprints are computed at once.
SLICE = 1 << 19

_UNODD = np.uint64(pow(int(ODD), -1, 1 << 64))
_DEALT = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("keys", pa.binary()), ("places", pa.binary()), ("names", pa.binary())])
_DEALT_DDL = "bucket int, part long, keys binary, places binary, names binary"


def fingerprints(raw: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit value for the ``width`` bytes from each place on; equal bytes have equal values."""
    count = len(raw) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    eights = np.ndarray((len(raw) - 7,), "<u8", np.ascontiguousarray(raw), strides=(1,))
    powers = np.cumprod(np.full(len(eights), ODD))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(eights * ODD) * powers)))
    return mix((sums[width - 7 :] - sums[:count]) * np.cumprod(np.full(count, _UNODD)))


def _pack(places: np.ndarray) -> bytes:
    """Ascending 32-bit places, lower halves first: the upper ones hardly change and so compress well."""
    return np.concatenate((places & 0xFFFF, places >> 16)).astype(np.uint16).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(data, np.uint16).reshape(2, -1).astype(np.uint32)
    return low | high << 16


def _chosen(size: int, bounds: np.ndarray, width: int, marks: list[bytes] | None) -> np.ndarray:
    """Places to look up: those of the cover, or all from which a marked place is reached within a cycle."""
    if marks is None:
        inside = np.zeros(CYCLE, bool)
        inside[COVER] = True
        wanted = np.resize(inside, size)
    else:
        steps = np.zeros(size + 1, np.int32)
        for start, spans in zip(bounds.tolist(), marks, strict=False):
            first, stop = np.frombuffer(spans, np.uint32).reshape(-1, 2).T.astype(np.int64)
            np.add.at(steps, start + np.maximum(first - CYCLE + 1, 0), 1)
            np.add.at(steps, start + stop, -1)
        wanted = np.cumsum(steps[:-1]) > 0
    for stop in bounds[1:].tolist():
        wanted[max(0, stop - width + 1) : stop] = False
    return wanted


def _deal(keys: np.ndarray, places: np.ndarray, names: list[bytes], starts: list[int], buckets: int, short: bool) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets, each distinct suffix once, and rows that say what the places are and which recur here."""
    part = int.from_bytes(names[0][:7], "little")
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order].astype(np.uint32)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    again = ~new
    again[:-1] |= ~new[1:]
    keys, here, places = keys[new], places[again], places[new]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.lexsort((places, bucket))
    bucket, keys, places = bucket[order], keys[order], places[order]
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(keys)])) if len(keys) else np.zeros(1, np.int64)
    keys = keys.astype(np.uint32) if short else keys
    about = part % buckets
    rows = [(about, part, None, np.array(starts, np.uint32).tobytes(), b"".join(names)), (about, part, None, _pack(np.sort(here)), None)]
    rows += [(int(bucket[a]), part, keys[a:b].tobytes(), _pack(places[a:b]), None) for a, b in zip(cuts, cuts[1:], strict=False)]
    for at in range(0, len(rows), 1000):
        yield pa.RecordBatch.from_pylist([dict(zip(_DEALT.names, row, strict=True)) for row in rows[at : at + 1000]], _DEALT)


def recurring(texts: DataFrame, width: int, buckets: int, marked: bool) -> DataFrame:
    """Where ``width`` bytes begin that also begin elsewhere: ``digest`` and ``spans`` of such places.

    ``texts`` has a ``digest`` of its own for each ``text``. Only places of the cover are looked up or,
    if ``marked``, those up to a cycle ahead of the row's ``spans``. A span is two 32-bit numbers, its first
    place and the one after its last. Texts without such places are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, names, starts, size, held = [], [], [], [], 0, 0
        for batch in batches:
            for at, column in text_chunks(batch.column("text")):
                column = column.cast(pa.large_binary())
                _, where, data = column.buffers()
                bounds = np.frombuffer(where, np.int64, len(column) + 1, column.offset * 8)
                raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
                bounds = bounds - bounds[0]
                marks = batch.column("spans").slice(at, len(column)).to_pylist() if marked else None
                chosen = np.flatnonzero(_chosen(len(raw), bounds, width, marks))
                for low in range(0, len(raw), SLICE):
                    some = chosen[np.searchsorted(chosen, low) : np.searchsorted(chosen, low + SLICE)]
                    if len(some):
                        keys.append(fingerprints(raw[low : low + SLICE + width - 1], width)[some - low])
                        places.append(some + size)
                        held += len(some)
                names += batch.column("digest").slice(at, len(column)).to_pylist()
                starts += (bounds[:-1] + size).tolist()
                size += len(raw)
                if size > GATHERED_BYTES or held > GATHERED:
                    yield from _deal(np.concatenate([*keys, np.empty(0, np.uint64)]), np.concatenate([*places, np.empty(0, np.int64)]), names, starts, buckets, not marked)
                    keys, places, names, starts, size, held = [], [], [], [], 0, 0
        if names:
            yield from _deal(np.concatenate([*keys, np.empty(0, np.uint64)]), np.concatenate([*places, np.empty(0, np.int64)]), names, starts, buckets, not marked)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["bucket"]):
            told = table.filter(pc.is_null(table.column("keys")))
            yield from told.select(["part", "places", "names"]).to_batches()
            rows = table.filter(pc.is_valid(table.column("keys")))
            if not rows.num_rows:
                continue
            keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint64 if marked else np.uint32)
            places = [_unpack(x) for x in rows.column("places").to_pylist()]
            order = np.argsort(keys, kind="stable")
            same = keys[order[1:]] == keys[order[:-1]]
            again = np.zeros(len(keys), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            parts = np.split(again, np.cumsum([len(x) for x in places])[:-1])
            found = [(part, _pack(x[mask])) for part, x, mask in zip(rows.column("part").to_pylist(), places, parts, strict=True) if mask.any()]
            if found:
                part, at = (pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), (pa.int64(), pa.binary()), strict=True))
                yield pa.RecordBatch.from_arrays([part, at, pa.nulls(len(found), pa.binary())], ["part", "places", "names"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["part"]):
            names, starts, places = b"", np.empty(0, np.uint32), []
            for at, name in zip(table.column("places").to_pylist(), table.column("names").to_pylist(), strict=True):
                if name is None:
                    places.append(_unpack(at))
                else:
                    names, starts = name, np.frombuffer(at, np.uint32)
            found = np.unique(np.concatenate(places)).astype(np.int64)
            if not len(found):
                continue
            text = np.searchsorted(starts, found, "right") - 1
            first = np.flatnonzero(np.concatenate(([True], (np.diff(found) > 1) | (np.diff(text) > 0))))
            last = np.append(first[1:], len(found)) - 1
            text, own = text[first], starts[text[first]].astype(np.int64)
            spans = np.stack((found[first] - own, found[last] + 1 - own), axis=1).astype(np.uint32)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(text)) + 1, [len(text)]))
            width = len(names) // len(starts)
            digests = [names[text[a] * width : (text[a] + 1) * width] for a in cuts[:-1]]
            data = [spans[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(data, pa.binary())], ["digest", "spans"])

    dealt = texts.mapInArrow(cut, _DEALT_DDL).repartition("bucket").sortWithinPartitions("bucket")
    told = dealt.mapInArrow(match, "part long, places binary, names binary").repartition("part").sortWithinPartitions("part")
    return materialise(told.mapInArrow(resolve, "digest binary, spans binary"), "recurring")


def without_repeats(texts: DataFrame) -> DataFrame:
    """What is left of texts (``digest``, ``text``, ``spans`` of recurring places): ``digest``, ``removed``, ``kept``.

    ``removed`` lists the stretches that go, as structs of ``start`` and ``length`` in bytes; ``kept`` is
    binary, since a stretch may begin or end within a character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                removed, kept = [], []
                for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist(), strict=True):
                    first, stop = np.frombuffer(spans, np.uint32).reshape(-1, 2).T.astype(np.int64)
                    stop += LEAST_BYTES - 1
                    apart = first[1:] > stop[:-1]
                    first, stop = first[np.append(True, apart)].tolist(), stop[np.append(apart, True)].tolist()
                    removed.append([{"start": a, "length": b - a} for a, b in zip(first, stop, strict=True)])
                    kept.append(b"".join(text[a:b] for a, b in zip([0, *stop], [*first, len(text)], strict=True)))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(removed, kind), pa.array(kept, pa.binary())], ["digest", "removed", "kept"])

    return texts.mapInArrow(run, "digest binary, removed array<struct<start: long, length: long>>, kept binary")


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents by the digests of their texts, and what goes from each text that shares passages.

    The first table has one row per document: ``doc_id``, ``n_bytes`` and ``digest`` (SHA-256). The second
    is that of ``without_repeats`` and has one row for each text that loses bytes: those of all passages of
    ``LEAST_BYTES`` that also start anywhere else, in the same or any other document. A text that several
    documents have goes whole if it is long enough. Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sizes = materialise(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "sizes")
    long_ones = sizes.where(F.col("n_bytes") >= LEAST_BYTES)
    copied = long_ones.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.first("n_bytes").alias("n_bytes")).where("n > 1")
    copied = materialise(copied, "copied-texts")
    texts = once_each(docs.where(F.octet_length("text") >= LEAST_BYTES).select("digest", "text"), "digest", copied.select("digest"))

    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = min(BUCKETS, max(16, total * len(COVER) // CYCLE // BUCKET))
    covered = recurring(texts, LEAST_BYTES - CYCLE + 1, buckets, marked=False)
    places = recurring(texts.join(small(covered), "digest"), LEAST_BYTES, buckets, marked=True)
    left = without_repeats(texts.join(small(places), "digest").join(small(copied.select("digest")), "digest", "left_anti"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("length")))
    return sizes, left.unionByName(copied.select("digest", whole.alias("removed"), F.lit(b"").alias("kept")))


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    sizes, removed = repeated_passages(read(spark, sf_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    changed = removed.select(
        "digest", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
    none = F.lit(0).cast("long")
    return sizes.join(small(materialise(changed, "changed-texts")), "digest", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"),
    )
