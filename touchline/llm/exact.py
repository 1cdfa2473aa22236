"""Exact duplicates, found with a cuckoo-filter index of live digests."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from touchline.llm.common import stored, workers_ready


class CuckooIndex:
    """Values by digest. 16-bit tags in a cuckoo filter say which slots to look at.

    Each digest has two buckets of four slots. A tag that matches is checked
    against the full digest kept in its slot, so lookups are exact. When an
    insertion finds no place, the table doubles and is filled again from the
    digests it holds.
    """

    _SLOTS = 4
    _MAX_MOVES = 200

    def __init__(self, buckets: int = 256) -> None:
        self._mask = buckets - 1  # the number of buckets is a power of two
        self._tags = array("H", bytes(2 * buckets * self._SLOTS))
        self._held: list[tuple[bytes, Any] | None] = [None] * (buckets * self._SLOTS)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def items(self) -> Iterator[tuple[bytes, Any]]:
        return (x for x in self._held if x is not None)

    @staticmethod
    def _tag(digest: bytes) -> int:
        return int.from_bytes(digest[8:10], "little") or 1

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self._mask

    def _slot(self, digest: bytes) -> int | None:
        tag = self._tag(digest)
        first = int.from_bytes(digest[:8], "little") & self._mask
        for bucket in (first, self._other(first, tag)):
            for slot in range(bucket * self._SLOTS, (bucket + 1) * self._SLOTS):
                if self._tags[slot] == tag and self._held[slot][0] == digest:
                    return slot
        return None

    def get(self, digest: bytes) -> Any:
        """The digest's value, or None if it is not live."""
        slot = self._slot(digest)
        return None if slot is None else self._held[slot][1]

    def insert(self, digest: bytes, value: Any) -> None:
        """Add a digest that is not live yet."""
        tag, entry = self._tag(digest), (digest, value)
        bucket = int.from_bytes(digest[:8], "little") & self._mask
        for move in range(self._MAX_MOVES):
            for b in (bucket, self._other(bucket, tag)):
                start = b * self._SLOTS
                for slot in range(start, start + self._SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._held[slot] = tag, entry
                        self._size += 1
                        return
            slot = self._other(bucket, tag) * self._SLOTS + move % self._SLOTS
            self._tags[slot], tag = tag, self._tags[slot]
            self._held[slot], entry = entry, self._held[slot]
            bucket = self._other(slot // self._SLOTS, tag)
        self._grow(entry)

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it was not live."""
        if (slot := self._slot(digest)) is None:
            return False
        self._tags[slot], self._held[slot] = 0, None
        self._size -= 1
        return True

    def _grow(self, homeless: tuple[bytes, Any]) -> None:
        entries = [*self.items(), homeless]
        self.__init__(2 * (self._mask + 1))
        for digest, value in entries:
            self.insert(digest, value)


def _better(a: tuple, b: tuple) -> bool:
    """Whether copy ``a`` (characters, id) is kept rather than ``b``: longer, then smaller id, ids before null."""
    if a[0] != b[0] or b[1] is None or a[1] is None:
        return (a[0], a[1] is not None) > (b[0], b[1] is not None)
    return a[1] < b[1]


def _combined(batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_live: int | None) -> Iterator[pa.RecordBatch]:
    """One row per digest with its number of copies and the copy to keep.

    With ``max_live`` the index never holds more digests than that: when full, it
    hands on the digests it holds and deletes them, and a digest may then come
    out more than once.
    """

    def rows(entries: list[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(entries), 10_000):
            part = entries[at : at + 10_000]
            columns = zip(*((d, n, *best) for d, (n, best) in part))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    index = CuckooIndex()
    for batch in batches:
        for digest, copies, *copy in zip(*(c.to_pylist() for c in batch.columns)):
            if (live := index.get(digest)) is None:
                if len(index) == max_live:
                    done = list(index.items())
                    yield from rows(done)
                    for old, _ in done:
                        index.delete(old)
                index.insert(digest, [copies, tuple(copy)])
            else:
                live[0] += copies
                if _better(tuple(copy), live[1]):
                    live[1] = tuple(copy)
    yield from rows(list(index.items()))


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space, as 64 hexadecimal digits; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def exact_duplicates(
    docs: DataFrame, *, text_col: str = "text", id_col: str = "doc_id", max_live: int = 200_000
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are so without white space; null and empty texts are
    equal to each other. The longest original text stays, then the one with the
    smallest id; a row without an id stays only if no copy as long has one. Rows
    that share an id and a text are kept or dropped together. Each task first
    combines the copies it reads, so a text with very many copies reaches the
    shuffle as few rows. Other columns of ``docs`` are ignored.
    """
    workers_ready(docs.sparkSession)
    text = F.col(text_col)
    each = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(text_digest(text)).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).cast("bigint").alias("chars"),
    )
    each = stored(each, "digests")
    fields = [("digest", BinaryType()), ("copies", LongType()), ("chars", LongType()), ("keep_id", each.schema["id"].dataType)]
    schema = StructType([StructField(*f) for f in fields])
    arrow = each.limit(0).select("digest", F.lit(1).cast("bigint").alias("copies"), "chars", F.col("id").alias("keep_id")).toArrow().schema
    arrow = pa.schema([pa.field(f.name, f.type) for f in arrow])

    def combine(df: DataFrame, live: int | None) -> DataFrame:
        return df.mapInArrow(lambda batches: _combined(batches, arrow, live), schema)

    partial = combine(each.select("digest", F.lit(1).cast("bigint").alias("copies"), "chars", "id"), max_live)
    groups = combine(partial.repartition("digest"), None)
    groups = stored(groups.select("digest", F.col("copies").alias("group_size"), "keep_id"), "digests")
    return each.join(groups, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
