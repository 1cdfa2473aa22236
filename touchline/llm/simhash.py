"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; near copies differ in few of them. The
distance join works on an embedding of the fingerprints: each pair of adjacent
bits is a segment, and a segment's number of set bits is a coordinate. The
Manhattan distance of two embeddings is never above the number of differing
bits, so it can rule pairs out. The 32 coordinates are dealt into blocks; within
distance d at most d blocks differ, so two linked fingerprints agree in all
coordinates of some ``blocks - d`` blocks and meet in that cell of the grid.
Cells are compared member against the members that are not yet linked, first by
the embedding, then exactly, and give one link per member and not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored, utf8, workers_ready
from touchline.llm.components import connected_components

SEED = 42
_LOW = 0x5555555555555555
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text, as a signed 64-bit number.

    A-Z count as a-z. A bit is set if over half of the XXH64 hashes of the word
    shingles have it, repeats included. A text of fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    value = sum(1 << i for i in np.flatnonzero(2 * counts > len(starts)).tolist())
    return value - (1 << 64) if value >> 63 else value


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a bigint column; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    return prints(text)


def _masks(blocks: int, agree: int) -> list[int]:
    """For every choice of ``agree`` of the blocks, the bits of their segments."""
    parts = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), blocks)]
    return [sum(chosen) for chosen in combinations(parts, agree)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def embedding(fp: Column) -> Column:
    """Each two-bit segment's count of set bits, written in unary (00, 01, 11).

    The number of differing bits of two such codes is their Manhattan distance.
    """
    low, next_bit = F.lit(_LOW), F.shiftrightunsigned(fp, 1)
    both = F.shiftleft(fp.bitwiseAND(next_bit).bitwiseAND(low), 1)
    return both.bitwiseOR(fp.bitwiseOR(next_bit).bitwiseAND(low))


def _cell_links(codes: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """(member, smallest member) of each group of linked fingerprints in one cell."""
    while len(prints) > 1:
        group, at = [prints[:1]], 0
        edge = [(codes[0], prints[0])]
        codes, prints = codes[1:], prints[1:]
        while at < len(edge) and len(prints):
            code, fp = edge[at]
            at += 1
            near = np.bitwise_count(codes ^ code) <= max_distance
            near &= np.bitwise_count(prints ^ fp) <= max_distance
            if near.any():
                group.append(prints[near])
                edge += zip(codes[near], prints[near])
                codes, prints = codes[~near], prints[~near]
        if len(group) > 1:
            members = np.concatenate(group).view(np.int64)
            first = int(members.min())
            yield from ((int(m), first) for m in members if m != first)


def _links_of_cells(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal cells; the rows come sorted by cell."""

    def links(cells: np.ndarray, codes: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        found: list[tuple[int, int]] = []
        cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        for i in np.flatnonzero(np.diff(cuts) > 1):
            s, e = cuts[i], cuts[i + 1]
            found += _cell_links(codes[s:e], prints[s:e], max_distance)
        a, b = zip(*found) if found else ((), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        cols = tuple(c.to_numpy().view(t) for c, t in zip(batch.columns, (np.int64, np.uint64, np.uint64)))
        if not len(cols[0]):
            continue
        if held and cols[0][-1] == held[-1][0][-1]:  # one cell goes on
            held.append(cols)
            continue
        cells, codes, prints = (np.concatenate(x) for x in zip(*held, cols))
        last = int(np.searchsorted(cells, cells[-1]))
        if last:
            yield links(cells[:last], codes[:last], prints[:last])
        held = [(cells[last:], codes[last:], prints[last:])]
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def near_links(prints: DataFrame, max_distance: int, blocks: int = 7) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    A group of mutually near fingerprints gets one link per member and shared
    cell, to the cell's smallest. More ``blocks`` make the cells finer and their
    number per fingerprint larger.
    """
    if not max_distance < blocks <= 32:
        raise ValueError("blocks must be above max_distance and at most 32")
    masks = F.array(*[F.lit(_signed(m)) for m in _masks(blocks, blocks - max_distance)])
    coded = prints.select("fp", embedding(F.col("fp")).alias("code"))
    cells = coded.select("fp", "code", F.posexplode(masks).alias("choice", "mask")).select(
        F.xxhash64("choice", F.col("code").bitwiseAND(F.col("mask"))).alias("cell"), "code", "fp"
    )
    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(lambda b: _links_of_cells(b, max_distance), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    *,
    text_col: str = "text",
    id_col: str = "doc_id",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest id that links lead to. Null and empty
    texts have fingerprint 0 and are linked like any other. Rows without an id
    keep their fingerprint and never name a component that has an id; rows that
    share an id are treated alike. Other columns of ``docs`` are ignored.
    """
    workers_ready(docs.sparkSession)
    each = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp"))
    each = stored(each, "fingerprints")
    firsts = stored(each.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    roots = connected_components(near_links(firsts, max_distance))
    grouped = firsts.join(roots, F.col("fp") == F.col("node"), "left")
    grouped = grouped.select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "root").select("fp", "component_id"), "components")
    return each.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
