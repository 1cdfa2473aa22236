"""Passages of 50 bytes or more that an earlier document has, removed byte by byte.

Comparing every 50-byte string of a corpus would move many times its size. Each
string is therefore represented by its anchor, the 24-byte piece in it with the
smallest hash, which equal strings share. Neighbouring strings mostly have the
same anchor, so only about one anchor for every 14 bytes travels, with a hash of
all strings it stands for. Where these agree between documents, all the strings
are repeats at once. Only where the same anchor stands in different surroundings,
at the edges of repeated passages, are single strings compared.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored, workers_ready

WIDTH = 50
_ANCHOR = (16, 8)  # bytes, as a sum of powers of two
_SEGMENT = 1 << 20
_COMPARED = 200_000
_TABLE = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_ROWS = "hash bigint, around bigint, doc bigint, start bigint, windows int"
_FOUND = "doc bigint, start bigint, windows int, open boolean"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Rolling hashes of all pieces of 1, 2, 4 ... 32 bytes, joined for other lengths."""

    def __init__(self, data: np.ndarray) -> None:
        self._by_length = {1: _TABLE[data]}
        for n in (1, 2, 4, 8, 16):
            half = self._by_length[n]
            self._by_length[2 * n] = half[: max(len(half) - n, 0)] * _power(n) + half[n:]

    def at(self, starts: np.ndarray | slice, lengths: tuple[int, ...]) -> np.ndarray:
        """Hashes of the pieces of sum(lengths) bytes at ``starts``."""
        total, offset = np.uint64(0), 0
        for n in lengths:
            part = self._by_length[n]
            own = part[offset : offset + starts.stop] if isinstance(starts, slice) else part[starts + offset]
            total, offset = total * _power(n) + own, offset + n
        return _mixed(total)


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, where each part starts, its document and offset) with texts put together or cut to about a megabyte.

    Parts of one text overlap by 49 bytes, so each 50-byte string is in one part.
    """
    def together() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cuts = np.cumsum([0, *map(len, held)])
        return np.frombuffer(b"".join(held), np.uint8), cuts, np.array(origins)

    held: list[bytes] = []
    origins: list[tuple[int, int]] = []
    size = 0
    for doc, text in zip(batch[0].to_pylist(), batch[1]):
        data = text.as_py()
        for offset in range(0, len(data) - WIDTH + 1, _SEGMENT):
            held.append(data[offset : offset + _SEGMENT + WIDTH - 1])
            origins.append((doc, offset))
            size += len(held[-1])
            if size >= _SEGMENT:
                yield together()
                held, origins, size = [], [], 0
    if held:
        yield together()


def _anchors(data: np.ndarray, cuts: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, around, doc, start, windows) of each anchor: the strings it stands for start at start, start + 1 ..."""
    hashes = Hashes(data)
    count = len(data) - WIDTH + 1
    pieces = hashes.at(slice(0, len(data) - sum(_ANCHOR) + 1), _ANCHOR)
    place = np.uint64((1 << 24) - 1)
    least = (pieces & ~place) | np.arange(len(pieces), dtype=np.uint64)
    for n in (1, 2, 4, 8):
        least = np.minimum(least[:-n], least[n:])
    span = WIDTH - sum(_ANCHOR) + 1 - 16
    least = np.minimum(least[:count], least[span : span + count]) & place
    part = np.repeat(np.arange(len(origin)), np.diff(cuts))[:count]
    whole = np.flatnonzero(np.arange(count) + WIDTH <= cuts[part + 1])
    least, part = least[whole], part[whole]
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (part[1:] != part[:-1]))))
    windows = np.diff(np.concatenate((first, [len(whole)])))
    start, anchor, part = whole[first], least[first].astype(np.int64), part[first]
    ends = hashes.at(start, (32, 16, 2)), hashes.at(start + windows - 1, (32, 16, 2))
    shape = ((anchor - start) << 8 | windows).astype(np.uint64)
    around = _mixed(ends[0] * np.uint64(3) + _mixed(ends[1] + shape))
    return pieces[anchor].view(np.int64), around.view(np.int64), origin[part, 0], start - cuts[part] + origin[part, 1], windows


def _later(key: np.ndarray, around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether an earlier document among these rows has the same anchor in the same surroundings."""
    both = key.view(np.uint64) + _mixed(around.view(np.uint64))
    order = np.argsort(both)
    new = np.concatenate(([True], np.diff(both[order]) != 0))
    later = np.empty(len(key), bool)
    later[order] = doc[order] > np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return later


def _combined(columns: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """The anchors of a batch, where of equal ones only the first document's stay.

    Those of later documents are repeats already. They go on with no hash, so that
    a passage with very many copies does not meet in one task.
    """
    if not columns:
        return
    key, around, doc, start, windows = (np.concatenate(c) for c in zip(*columns))
    later = _later(key, around, doc)
    for at in range(0, len(key), 100_000):
        cut = slice(at, at + 100_000)
        yield pa.record_batch(
            [pa.array(key[cut]), pa.array(around[cut], mask=later[cut]), pa.array(doc[cut]), pa.array(start[cut]), pa.array(windows[cut], pa.int32())],
            ["hash", "around", "doc", "start", "windows"],
        )


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _combined([_anchors(*segment) for segment in _segments(batch)])


def _places(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(starts, windows) of each row; both are empty for null."""
    starts, windows = (column.values.field(k).to_numpy() for k in (0, 1))
    cuts = column.offsets.to_pylist()
    for low, high in zip(cuts, cuts[1:]):
        yield starts[low:high], windows[low:high]


def _open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the anchors left open, as an anchor that stands for one string."""
    for batch in batches:
        columns = []
        for doc, text, (starts, windows) in zip(batch[0].to_pylist(), batch[1].to_pylist(), _places(batch[2])):
            each = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            for low in range(0, len(text), _SEGMENT):
                own = each[(each >= low) & (each < low + _SEGMENT)] if len(text) > _SEGMENT else each
                if len(own):
                    hashes = Hashes(np.frombuffer(text[low : low + _SEGMENT + WIDTH - 1], np.uint8))
                    strings = hashes.at(own - low, (32, 16, 2)).view(np.int64)
                    columns.append((strings, np.zeros_like(own), np.full_like(own, doc), own, np.ones_like(own)))
        yield from _combined(columns)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among anchors sorted by hash, and the anchors left open.

    An anchor is a repeat if an earlier document has it in the same surroundings.
    It is open if it is the first in its surroundings, but its hash has others too.
    Rows are compared some 200,000 at a time. Of a hash that may go on, only the
    first anchors are held; when they are many, more rows are read between
    comparisons, so that the work stays in proportion.
    """

    def found(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, is_open: bool) -> pa.RecordBatch:
        columns = [pa.array(doc), pa.array(start), pa.array(windows, pa.int32()), pa.array(np.full(len(doc), is_open))]
        return pa.record_batch(columns, ["doc", "start", "windows", "open"])

    held: list[tuple[np.ndarray, ...]] = []
    size, enough = 0, _COMPARED
    for batch in batches:
        done = batch[1].is_null().to_numpy(zero_copy_only=False)
        columns = tuple(c.fill_null(0).to_numpy() for c in batch.columns)
        if done.any():
            yield found(*(c[done] for c in columns[2:]), False)
            columns = tuple(c[~done] for c in columns)
        held.append(columns)
        size += len(columns[0])
        if size >= enough:
            columns = yield from _firsts(held, found)
            goes_on = columns[0] == columns[0][-1]
            yield from _ambiguous([c[~goes_on] for c in columns], found)
            held = [tuple(c[goes_on] for c in columns)]
            size = len(held[0][0])
            enough = max(_COMPARED, 2 * size)
    if size:
        yield from _ambiguous((yield from _firsts(held, found)), found)


def _firsts(held: list[tuple[np.ndarray, ...]], found) -> Generator[pa.RecordBatch, None, list[np.ndarray]]:
    """Yields the repeats among the held anchors and returns the others."""
    columns = [np.concatenate(c) for c in zip(*held)]
    later = _later(*columns[:3])
    yield found(*(c[later] for c in columns[2:]), False)
    return [c[~later] for c in columns]


def _ambiguous(columns: list[np.ndarray], found) -> Iterator[pa.RecordBatch]:
    """Of first anchors, those whose hash stands in several surroundings."""
    key, around, *rest = columns
    if len(key):
        new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        several = np.minimum.reduceat(around, new) != np.maximum.reduceat(around, new)
        chosen = np.repeat(several, np.diff(np.concatenate((new, [len(key)]))))
        yield found(*(c[chosen] for c in rest), True)


def _compare(anchors: DataFrame) -> DataFrame:
    spread = F.when(F.col("around").isNull(), F.xxhash64("doc", "start")).otherwise(F.col("hash"))
    dealt = anchors.withColumn("hash", spread).repartition("hash").sortWithinPartitions("hash")
    return stored(dealt.mapInArrow(_compared, _FOUND), "passages")


def _cut(text: bytes, starts: np.ndarray, windows: np.ndarray) -> tuple[int, int, bytes]:
    """(bytes removed, maximal runs of them, what is left)."""
    if not len(starts):
        return 0, 0, text
    order = np.argsort(starts)
    low = starts[order]
    high = np.maximum.accumulate((starts + windows + WIDTH - 1)[order])
    new = np.flatnonzero(low[1:] > high[:-1]) + 1
    low, high = low[[0, *new]].tolist(), high[[*(new - 1), -1]].tolist()
    return sum(high) - sum(low), len(low), b"".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)]))


def without_repeated_passages(docs: DataFrame, *, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` is the text's UTF-8 form less every byte in a 50-byte string that also
    starts in a document with a smaller id; what is left need not be valid UTF-8.
    ``n_spans`` counts the maximal runs removed. Null texts are empty. Ids are
    whole numbers; a row without one keeps its text, and rows that share one are
    one document. Other columns of ``docs`` are ignored.
    """
    workers_ready(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    known = texts.where("doc IS NOT NULL")
    places = F.collect_list(F.struct("start", "windows")).alias("places")

    compared = _compare(known.mapInArrow(_all_anchors, _ROWS))
    left_open = compared.where("open").groupBy("doc").agg(places)
    strings = known.join(left_open, "doc").select("doc", "text", "places")
    repeats = compared.where("NOT open").union(_compare(strings.mapInArrow(_open_strings, _ROWS)).where("NOT open"))

    @F.arrow_udf("n_removed bigint, n_spans bigint, kept binary")
    def cut(text: pa.Array, where: pa.Array) -> pa.Array:
        columns = list(zip(*(_cut(t.as_py(), *w) for t, w in zip(text, _places(where))))) or [()] * 3
        types = (pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_removed", "n_spans", "kept"])

    joined = texts.join(repeats.groupBy("doc").agg(places), "doc", "left")
    result = joined.select("doc", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "places").alias("cut"))
    return result.select(F.col("doc").alias(id_col), "n_bytes", "cut.*")
