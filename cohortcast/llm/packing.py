"""Pack documents into as few training sequences of a fixed length as possible.

Texts become token ids, and only documents longer than a sequence are cut.
Placing the pieces needs their lengths alone. They are dealt to groups of a
bounded size, each packed on its own: best fit first, then a local search
that moves pieces between sequences with room left, or exchanges one for one
or two for one. Every step increases the sum of the squared fills, which
empties the least filled sequences. A group wastes less than a sequence or
two against packing all at once.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cohortcast.llm.encoding import encoder
from cohortcast.sources.sinks import scratch_folder, stage

END_ID = 2
CAPACITY = 1024
GROUP_PIECES = 20_000
# Pieces that a task hands on at once: a few megabytes of ids, however many texts arrive together.
BATCH_PIECES = 1_000


def _pieces(batches: Iterator[pa.RecordBatch], encode: Callable[[str], bytes], capacity: int,
            end: bytes) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(doc_id, piece, start, length, ids) of the texts, made one document at a time."""
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            ids = encode(text.as_py() or "") + end
            size, piece, start = len(ids) // 4, 0, 0
            while start < size:
                length = (size - start) % capacity or capacity
                yield doc.as_py(), piece, start, length, ids[4 * start:4 * (start + length)]
                piece, start = piece + 1, start + length


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document (doc_id long, text string), in pieces that fit a sequence.

    tokenizer: path of a tokenizer file, readable on every executor. A null
    text counts as empty; every document ends with `end_id`. A document longer
    than `capacity` is cut so that all pieces but the first are full.

    Returns (doc_id, piece, start, length, ids); ids are little-endian unsigned
    32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, encoder(tokenizer).encode, capacity, end_id.to_bytes(4, "little"))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        while rows := list(islice(pieces, BATCH_PIECES)):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Pack items of the given lengths; returns the items of each sequence."""
    bins: list[list[int]] = []
    # Sequences by room left, and the rooms in use as the bits of one number.
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    full = [bins[b] for b in by_room[0]]
    return full + _search([bins[b] for room in by_room[1:] for b in room], lengths, capacity)


def _sums(sizes: list[int]) -> tuple[set[int], set[int], set[int]]:
    """The total lengths of none, one and two of the items."""
    distinct = sorted(set(sizes))
    pairs = {one + other for n, one in enumerate(distinct) for other in distinct[:n]}
    return {0}, set(distinct), pairs | {2 * size for size, count in Counter(sizes).items() if count > 1}


def _take(items: list[int], lengths: list[int], count: int, size: int) -> tuple[int, ...]:
    """`count` of the items, of `size` in total."""
    return next(some for some in combinations(items, count) if sum(lengths[i] for i in some) == size)


class _Open:
    """Sequences with room left, found by their fill and what one or two of their items take up."""

    def __init__(self) -> None:
        self._holders: dict[tuple[int, int, int], dict[int, None]] = {}
        # For each fill, the totals of none, one and two items as the bits of three numbers.
        self._totals: dict[int, list[int]] = {}

    def add(self, number: int, sizes: list[int]) -> None:
        fill = sum(sizes)
        totals = self._totals.setdefault(fill, [0, 0, 0])
        for count, sums in enumerate(_sums(sizes)):
            for size in sums:
                self._holders.setdefault((fill, count, size), {})[number] = None
                totals[count] |= 1 << size

    def remove(self, number: int, sizes: list[int]) -> None:
        fill = sum(sizes)
        totals = self._totals[fill]
        for count, sums in enumerate(_sums(sizes)):
            for size in sums:
                holders = self._holders[fill, count, size]
                del holders[number]
                if not holders:
                    del self._holders[fill, count, size]
                    totals[count] &= ~(1 << size)
        if not totals[0]:
            del self._totals[fill]

    def best_step(self, sizes: list[int], capacity: int) -> tuple[int, tuple[int, int], tuple[int, int]] | None:
        """The exchange with the largest gain in squared fill for a sequence of these lengths.

        Returns the other sequence and (count, total length) of the items that
        go there and of those that come back.
        """
        own, (_, ones, pairs) = sum(sizes), _sums(sizes)
        best, found = 0, None
        for fill in sorted(f for f in self._totals if f >= own):
            room = capacity - fill
            if room * (capacity - own) <= best:
                break
            none, one, two = self._totals[fill]
            for count, outs, backs in ((1, ones, none | one | two), (2, pairs, none | one)):
                for out in outs:
                    # The least that must come back for `out` to fit.
                    least = max(out - room, 0)
                    fitting = backs >> least
                    back = least + (fitting & -fitting).bit_length() - 1
                    moved = out - back
                    if fitting and moved > 0 and moved * (fill - own + moved) > best:
                        best, found = moved * (fill - own + moved), (fill, (count, out), back)
        if found is None:
            return None
        fill, out, back = found
        count = next(c for c in range(3) if (fill, c, back) in self._holders)
        return next(iter(self._holders[fill, count, back])), out, (count, back)


def _search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Shift length from the least filled sequences into fuller ones until no step gains."""
    def sizes(number: int) -> list[int]:
        return [lengths[i] for i in bins[number]]

    with_room = _Open()
    for number in range(len(bins)):
        with_room.add(number, sizes(number))
    # Lengths of sequences that found no step since the last one was taken.
    stuck: set[tuple[int, ...]] = set()
    for source in sorted(range(len(bins)), key=lambda number: sum(sizes(number))):
        if sum(sizes(source)) == capacity or tuple(sorted(sizes(source))) in stuck:
            continue
        with_room.remove(source, sizes(source))
        while bins[source]:
            step = with_room.best_step(sizes(source), capacity)
            if step is None:
                stuck.add(tuple(sorted(sizes(source))))
                with_room.add(source, sizes(source))
                break
            stuck.clear()
            target, out, back = step
            with_room.remove(target, sizes(target))
            out, back = _take(bins[source], lengths, *out), _take(bins[target], lengths, *back)
            bins[source] = [i for i in bins[source] if i not in out] + list(back)
            bins[target] = [i for i in bins[target] if i not in back] + list(out)
            if sum(sizes(target)) < capacity:
                with_room.add(target, sizes(target))
    return [items for items in bins if items]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece (doc_id, piece, length, ...) its sequence_id and offset there.

    `pieces` should be stored: it is counted first. No length may exceed
    `capacity`. Other columns are kept. Sequences have no gaps.
    """
    groups = pieces.count() // group_pieces + 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        first = int(rows["_group"].iloc[0]) << 32
        for number, items in enumerate(pack_lengths(lengths, capacity)):
            place = 0
            for item in items:
                sequence[item], offset[item] = first + number, place
                place += lengths[item]
        return rows.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    schema = StructType(list(pieces.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast(IntegerType()))
            .groupBy("_group").applyInPandas(place, schema))


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = cut_documents(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stage(pieces, scratch_folder(docs.sparkSession, "pieces")))


def packed_documents_of(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents in `folder` with the byte-level tokenizer of TOKENIZER_DIR."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
