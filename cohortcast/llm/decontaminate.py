"""Find passages of benchmark items inside documents, by winnowing.

A window of `window` words is shared when it occurs word for word in both.
Of every run of neighbouring k-word grams that fits into a window, both sides
keep the smallest hash. Equal windows keep equal hashes, so each shared
window leaves a fingerprint that matches. A match is then extended along both
texts as far as the words agree, and counts if it spans a whole window.

The items' fingerprints go to every task in blocks of a bounded size, one
pass over the documents for each block; no document leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.words import ALPHANUMERIC, Words, find_words, fingerprints, gram_hashes, text_slices

# Characters of benchmark text whose fingerprints are held in memory at once.
BLOCK_CHARS = 16_000_000

PASSAGES = "array<struct<item_id: string, first: int, last: int>>"


class _Items:
    """Fingerprints of a block of benchmark items, in the order of their hashes."""

    def __init__(self, items: pd.DataFrame, window: int) -> None:
        self.window = window
        self.ids = items["item_id"].tolist()
        self.words: list[Words] = []
        hashes, owners, places = [], [], []
        self.short: set[int] = set()
        for number, text in enumerate(items["text"]):
            data = np.frombuffer(text.encode(), np.uint8)
            words = find_words(data, np.array([0, len(data)]), ALPHANUMERIC)
            self.words.append(words)
            count = len(words.hashes)
            if not count:
                continue
            if count < window:
                self.short.add(count)
                where, found = np.zeros(1, np.int64), gram_hashes(words.hashes, count)
            else:
                where, found = fingerprints(words.hashes, window)
            hashes.append(found)
            places.append(where)
            owners.append(np.full(len(found), number))
        joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (hashes, owners, places)]
        order = np.argsort(joined[0], kind="stable")
        self.hashes, self.owners, self.places = (x[order] for x in joined)
        self.hashes = self.hashes.astype(np.uint64)
        # Most grams of the documents are in no item: a small table of hashed bits says so at once.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.hashes >> np.uint64(42)).astype(np.int64)] = True

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word position, item, word position in the item) of every equal fingerprint."""
        yield from (self._look_up(*fingerprints(hashes, self.window)),)
        for count in sorted(self.short):
            grams = gram_hashes(hashes, count)
            yield self._look_up(np.arange(len(grams)), grams)

    def _look_up(self, where: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        maybe = self.seen[(hashes >> np.uint64(42)).astype(np.int64)]
        where, hashes = where[maybe], hashes[maybe]
        first, last = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        times = last - first
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(where, times), self.owners[entry], self.places[entry]

    def passages(self, words: Words) -> list[list[tuple]]:
        """Per text, (item_id, first word, last word) of every passage that spans a whole window."""
        found: list[list[tuple]] = [[] for _ in words.first[1:]]
        tried: set[tuple[int, int, int]] = set()
        for where, items, places in self.matches(words.hashes):
            texts = np.searchsorted(words.first, where, "right") - 1
            for text, item, shift in zip(texts.tolist(), items.tolist(), (where - places).tolist(), strict=True):
                if (text, item, shift) not in tried:
                    tried.add((text, item, shift))
                    found[text].extend(self._extend(words, text, item, shift))
        return [sorted(set(each)) for each in found]

    def _extend(self, words: Words, text: int, item: int, shift: int) -> Iterator[tuple]:
        """Runs of equal words when word i of the item lies on word i + shift of the texts."""
        other, begin = self.words[item], int(words.first[text])
        start, end = max(begin, shift), min(int(words.first[text + 1]), shift + len(other.hashes))
        equal = words.hashes[start:end] == other.hashes[start - shift:end - shift]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], equal.view(np.int8), [0]))))
        for first, last in zip((edges[::2] + start).tolist(), (edges[1::2] + start).tolist(), strict=True):
            if last - first >= min(self.window, len(other.hashes)) \
                    and words.spelled(first, last) == other.spelled(first - shift, last - shift):
                yield self.ids[item], first - begin, last - begin - 1


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every passage of a benchmark item in every document.

    docs: (doc_id long, text string). benchmark: (item_id, text string); items
    without an id or text take no part. Other columns are ignored.

    Words are runs of letters, digits and characters above U+007F, with A-Z
    read as a-z. An item of fewer than `window` words must occur whole. Texts
    that are null or without words have no passages.

    Returns (doc_id, n_words, passages): item_id as text, and the first and the
    last word of the passage, counted from 0. Passages can overlap.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    if blocks == 1:
        return _passages_of_block(docs, items.distinct().toPandas(), window).drop("text_hash")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toPandas()
        passages = _passages_of_block(docs, part, window)
        found = passages if found is None else found.unionByName(passages)
    # Each block has every row of the documents once. Equal rows have equal passages, so
    # they are merged together and then returned as often as they came.
    return (found.groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("passages")))).alias("passages"),
                 (F.count("*") / blocks).cast("int").alias("times"))
            .select("doc_id", "n_words", "passages", F.explode(F.sequence(F.lit(1), "times")).alias("time")).drop("time"))


def _passages_of_block(docs: DataFrame, items: pd.DataFrame, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Items(shared.value, window)
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            counts, passages = [], []
            for _, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, ALPHANUMERIC)
                counts.extend(np.diff(words.first).tolist())
                passages.extend([[dict(zip(("item_id", "first", "last"), p, strict=True)) for p in each]
                                 for each in block.passages(words)])
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                                   "passages": pa.array(passages, kind), "text_hash": batch.column(2)})

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(search, f"doc_id long, n_words long, passages {PASSAGES}, text_hash long"))


def words_covered(passages: str) -> Column:
    """How many words lie in any of the passages of a column."""
    return F.expr(f"""aggregate(array_sort(transform({passages}, p -> struct(p.first, p.last))),
        struct(-1 as done, 0L as words),
        (sum, p) -> struct(greatest(sum.done, p.last) as done,
                           sum.words + greatest(0, p.last - greatest(sum.done, p.first - 1)) as words),
        sum -> sum.words)""")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, how much of it comes from the benchmark.

    Returns doc_id, n_words, n_hit (words within a passage), n_items, items_sha256
    (of the ids as text, in order, joined by commas), contaminated and passages.
    """
    items = F.array_sort(F.array_distinct(F.col("passages.item_id")))
    return benchmark_passages(docs, benchmark, window).select(
        "doc_id", "n_words", words_covered("passages").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"), "passages")


def contamination_of(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in `folder` comes from its benchmark table."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
