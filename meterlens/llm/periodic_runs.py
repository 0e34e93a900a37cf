"""Stretches of words that repeat with a period, found by convolution in blocks.

At each scale the words are cut into blocks of B, and every block is compared with all places from B to
2B words on at once: the squared differences to each place are sums and products of numbers that stand
for words, and a number-theoretic transform gives them exactly, modulo a prime. A place with difference
zero gives a distance, from which the stretch is followed word by word in both directions. A run holds
its period three times at least, so one of its blocks lies whole before its copy at the run's own scale.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.shared import mix, text_chunks

#: A run has this many words at least, and its period at least ``TURNS`` times.
LEAST_WORDS = 24
TURNS = 3
#: Words of the smallest blocks.
BLOCK = 8
#: The modulus, 15 * 2^27 + 1, and a generator of its roots of unity.
PRIME = 2013265921
GENERATOR = 31
#: Numbers that are transformed at once.
AT_ONCE = 1 << 20

RESULT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity of order ``size``, up to the half of it."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(powers):
        more = min(done, len(powers) - done)
        powers[done : done + more] = powers[:more] * np.uint64(pow(root, done, PRIME)) % PRIME
        done += more
    return powers


def _transform(rows: np.ndarray) -> None:
    """Transform each row in place; the results are in bit-reversed order."""
    size = half = rows.shape[1]
    while half > 1:
        half //= 2
        pairs = rows.reshape(len(rows), size // (2 * half), 2, half)
        first, second = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 1], pairs[:, :, 0] = (first + PRIME - second) * _roots(2 * half, False) % PRIME, (first + second) % PRIME


def _transform_back(rows: np.ndarray) -> None:
    """Undo ``_transform`` in place."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), size // (2 * half), 2, half)
        first, second = pairs[:, :, 0].copy(), pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        pairs[:, :, 0], pairs[:, :, 1] = (first + second) % PRIME, (first + PRIME - second) % PRIME
        half *= 2
    rows *= np.uint64(pow(size, -1, PRIME))
    rows %= np.uint64(PRIME)


def recurrences(values: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks come again: pairs of a start and a distance from ``low`` to ``high - 1``, by distance.

    The ``block`` values from each start are compared with those at every distance. Values are below
    ``PRIME``; sums of squares of different ones can be zero by chance, once in ``PRIME`` cases.
    """
    reach = high - low + block - 1
    size = 1 << (max(reach, 2 * block) - 1).bit_length()
    padded = np.concatenate((values, np.zeros(high + block, np.uint64)))
    found = []
    for at in range(0, len(starts), max(1, AT_ONCE // size)):
        some = starts[at : at + max(1, AT_ONCE // size)]
        blocks, windows = np.zeros((2, len(some), size), np.uint64)
        blocks[:, :block] = padded[some[:, None] + np.arange(block)][:, ::-1]
        windows[:, :reach] = padded[some[:, None] + np.arange(low, low + reach)]
        own = (blocks * blocks % PRIME).sum(axis=1)
        sums = np.zeros((len(some), reach + 1), np.uint64)
        np.cumsum(windows[:, :reach] ** 2 % PRIME, axis=1, out=sums[:, 1:])
        _transform(blocks)
        _transform(windows)
        blocks *= windows
        blocks %= np.uint64(PRIME)
        _transform_back(blocks)
        products = blocks[:, block - 1 : block - 1 + high - low]
        theirs = sums[:, block:] - sums[:, :-block]
        where, distance = np.nonzero((own[:, None] + theirs + 2 * (PRIME - products)) % PRIME == 0)
        found.append((some[where], distance + low))
    starts, distances = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((starts, distances))
    return starts[order], distances[order]


def _same_for(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on equal those ``distance`` further, going by ``step`` (1 or -1)."""
    room = len(words) - distance - at if step > 0 else at + 1
    done, look = 0, 32
    while done < room:
        look = min(look, room - done)
        low = at + done if step > 0 else at - done - look + 1
        differ = np.flatnonzero(words[low : low + look] != words[low + distance : low + distance + look])
        if len(differ):
            return done + int(differ[0] if step > 0 else look - 1 - differ[-1])
        done, look = done + look, look * 2
    return done


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a sequence of word numbers, in order.

    A run is a stretch with smallest period q, of ``max(LEAST_WORDS, TURNS * q)`` words at least, that no
    neighbouring word extends.
    """
    size = len(words)
    if size < LEAST_WORDS:
        return []
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gap = np.full(size, size)
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    values = mix(words.astype(np.uint64) + np.uint64(1)) % np.uint64(PRIME)
    # For each place the end of the known run that goes on longest from there.
    known = np.zeros(size, np.int64)
    found = []
    block, low, high = BLOCK, 1, BLOCK
    # A block can come again only if each of its words does.
    gaps = gap[: size // block * block].reshape(-1, block).max(axis=1)
    while TURNS * low <= size and len(gaps):
        starts = np.flatnonzero(gaps < high) * block
        # Inside a known run of a smaller period whatever recurs belongs to that run.
        starts = starts[known[starts] < np.minimum(starts + high - 1 + block, size)]
        new, last, end = [], 0, 0
        for at, distance in zip(*(x.tolist() for x in recurrences(values, starts, block, low, high)), strict=True) if len(starts) else ():
            if known[at] >= at + block + distance or (distance == last and at < end):
                continue
            if at + block + distance > size or (words[at : at + block] != words[at + distance : at + distance + block]).any():
                continue
            start = at - (_same_for(words, at - 1, distance, -1) if at else 0)
            last, end = distance, at + block + _same_for(words, at + block, distance, 1)
            if end + distance - start >= max(LEAST_WORDS, TURNS * distance):
                new.append((start, end + distance - start, distance))
                if distance < block:
                    known[start : end + distance] = np.maximum(known[start : end + distance], end + distance)
        for start, length, _ in new:
            known[start : start + length] = np.maximum(known[start : start + length], start + length)
        found += new
        if low > 1:
            block *= 2
            gaps = gaps[: len(gaps) // 2 * 2].reshape(-1, 2).max(axis=1)
        low, high = block, 2 * block
    return sorted(found)


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        return b" ".join(compress(words, keep.tolist()))
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of each document's words, and its text with only the first period of every run.

    Columns: ``doc_id``; ``runs`` by start (a word's number, from 0) and period; ``collapsed``, the words
    that are left, joined by single blanks. Words are separated by ASCII white space and compared as they
    are. Null and empty texts have no runs and an empty text. There is one row per document, repeated
    ones included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch.column("text")):
                # Each text has word numbers of its own, so that no run passes from one to the next.
                number = count().__next__
                words = [text.encode().split() if text else [] for text in texts.to_pylist()]
                numbers = [np.fromiter(map(defaultdict(number).__getitem__, x), np.int64, len(x)) for x in words]
                bounds = np.cumsum([0, *(len(x) for x in words)])
                mine: list[list[tuple[int, int, int]]] = [[] for _ in words]
                for start, length, period in find_runs(np.concatenate(numbers)):
                    text = int(np.searchsorted(bounds, start, "right")) - 1
                    mine[text].append((start - int(bounds[text]), length, period))
                flat = np.array([x for runs in mine for x in runs], np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in flat.T], ["start", "length", "period"])
                offsets = pa.array(np.cumsum([0, *(len(x) for x in mine)]), pa.int32())
                left = pa.array([_without_repeats(*x) for x in zip(words, mine, strict=True)], pa.binary())
                ids = batch.column("doc_id").slice(at, len(texts))
                lists = pa.ListArray.from_arrays(offsets, runs)
                yield pa.RecordBatch.from_arrays([ids, lists, left.cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RESULT)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, the run with the most turns, and digests of all runs and of what is left.

    Of runs with as many turns the first counts, then the one of the smaller period. Its columns are null
    where there is no run. ``exponent_milli`` is its length in thousandths of its period. ``runs_sha256``
    digests a line ``start,length,period`` for each run, ``collapsed_sha256`` the text without repeats.
    """
    most = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", *(run[x].cast("string") for x in ("start", "length", "period"))))
    rows = periodic_runs(docs).withColumn("most", most)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
