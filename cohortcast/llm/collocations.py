"""Phrases whose words occur together far more often than by chance, per language.

A phrase's score compares its count with what its parts' counts would give,
at the cut where it holds together least. For a phrase that starts or ends
with a word of count f, the score is at most 1000 n / f, where n counts the
language's words: no phrase is more frequent than its parts. The search
therefore starts with the phrases around rare words, where the bound is high,
and grows them word by word as long as their parts are frequent enough. It
takes in more frequent words only while the bound of those left out could
still reach the last phrase of the report, ties included.

Words are known by a 64-bit hash of language and letters, phrases by the
hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.llm.words import byte_class, find_words, mix, text_slices
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.sources.sinks import scratch_folder, stage

# Phrases don't go on past these; words also end at spaces and tabs.
BREAKS = b".,;:!?\n\v\f\r"
WORDS = byte_class(BREAKS + b" \t")
LONGEST = 5
# The language of documents without one.
UNKNOWN_LANGUAGE = "und"

# Bits of a filter: the least power of two with so many for each entry, up to the largest (16 MB).
BITS_PER_ENTRY = 16
LARGEST_FILTER = 1 << 27
# Different phrases that a task counts before it passes the counts on.
PHRASES_AT_ONCE = 500_000


@dataclass(frozen=True)
class _Filter:
    """A fixed-size set of hashes that may also hold others, never fewer."""

    words: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bit = mix(hashes) & np.uint64(64 * len(self.words) - 1)
        return (self.words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _filter(hashes: DataFrame) -> _Filter:
    """A filter that holds the column `hash` of a table. The driver gets its bits from the tasks, 32 MB at most."""
    entries = hashes.count()
    size = min(LARGEST_FILTER, max(64, 1 << (BITS_PER_ENTRY * max(entries, 1) - 1).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = mix(batch.column(0).to_numpy().view(np.uint64)) & np.uint64(size - 1)
            yield pa.record_batch({"word": (bit >> np.uint64(6)).astype(np.int64),
                                   "bits": (np.uint64(1) << (bit & np.uint64(63))).view(np.int64)})

    rows = (hashes.select("hash").mapInArrow(place, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    words = np.zeros(size // 64, np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return _Filter(words)


@dataclass(frozen=True)
class _Run:
    """Words of a run of texts with hashes by language; `piece` differs between words that no phrase joins."""

    hashes: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, _Run]]:
    """Words of a batch (lang, text), with the row that each run starts at."""
    names = batch.column(0).fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names.dictionary.to_pylist()],
                     np.uint64)[names.indices.to_numpy()]
    breaks = ~byte_class(BREAKS)
    for first, data, offsets in text_slices(batch.column(1)):
        found = find_words(data, offsets, WORDS)
        counts = np.diff(found.first)
        seed = np.repeat(seeds[first:first + len(counts)], counts)
        before = np.concatenate(([0], np.cumsum(breaks[data])))[found.starts]
        document = np.repeat(np.arange(len(counts)), counts)
        yield first, _Run(mix(found.hashes ^ seed), before + document * (len(data) + 1), found.starts, found.ends, data)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(hash, lang, word, f) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in _runs(batch):
                hashes, place, counts = np.unique(run.hashes, return_index=True, return_counts=True)
                if not len(hashes):
                    continue
                words = [run.data[s:e].tobytes().decode("utf-8", "replace") for s, e in
                         zip(run.starts[place].tolist(), run.ends[place].tolist(), strict=True)]
                # The row of a word tells its language.
                row = first + run.piece[place] // (len(run.data) + 1)
                yield pa.record_batch({"hash": hashes.view(np.int64), "lang": batch.column(0).take(pa.array(row)),
                                       "word": pa.array(words, pa.string()), "f": counts})

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (docs.select("lang", "text").mapInArrow(count, "hash long, lang string, word string, f long")
            .groupBy("hash").agg(F.min(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))).alias("lang"),
                                 F.min(F.translate("word", upper, lower)).alias("word"), F.sum("f").alias("f")))


def _phrase_counts(docs: DataFrame, lengths: range, frequent: _Filter, frontier: _Filter, pairs: _Filter | None,
                   least: int) -> DataFrame:
    """Phrases (words array<long>, f) of these lengths that start or end in the frontier and occur `least` times.

    All words need to be in `frequent` and, if given, all pairs of neighbours
    with a frontier word in `pairs`.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, frontier, pairs))
    names = [f"w{i}" for i in range(lengths[-1])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frontier, pairs = shared.value
        # By length, the phrases as rows of hashes and their counts so far.
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {length: [] for length in lengths}
        held = 0

        def counted(length: int) -> pa.RecordBatch:
            phrases = np.concatenate([part for part, _ in waiting[length]])
            counts = np.concatenate([part for _, part in waiting[length]])
            phrases, counts = _distinct(phrases, counts)
            columns = [pa.array(phrases[:, i].view(np.int64)) if i < length else pa.nulls(len(phrases), pa.int64())
                       for i in range(lengths[-1])]
            return pa.record_batch([*columns, pa.array(counts)], names=[*names, "f"])

        for batch in batches:
            for _, run in _runs(batch):
                usual, near = frequent.has(run.hashes), frontier.has(run.hashes)
                joined = (run.piece[1:] == run.piece[:-1]) & usual[1:] & usual[:-1]
                if pairs is not None:
                    counted_pair = near[1:] | near[:-1]
                    joined &= ~counted_pair | pairs.has(pair_hash(run.hashes[:-1], run.hashes[1:]))
                chain = joined
                for length in range(2, lengths[-1] + 1):
                    if length > 2:
                        chain = chain[:-1] & joined[length - 2:]
                    if length not in lengths or not len(chain):
                        continue
                    at = np.flatnonzero(chain & (near[:len(chain)] | near[length - 1:]))
                    if len(at):
                        part = _distinct(run.hashes[at[:, None] + np.arange(length)], np.ones(len(at), np.int64))
                        waiting[length].append(part)
                        held += len(part[1])
                if held > PHRASES_AT_ONCE:
                    yield from (counted(length) for length in lengths if waiting[length])
                    waiting, held = {length: [] for length in lengths}, 0
        yield from (counted(length) for length in lengths if waiting[length])

    schema = ", ".join(f"{name} long" for name in [*names, "f"])
    return (docs.select("lang", "text").mapInArrow(count, schema).groupBy(*names).agg(F.sum("f").alias("f"))
            .where(F.col("f") >= least).select(F.array_compact(F.array(*names)).alias("words"), "f"))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _distinct(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal neighbours among `phrases` as one, with the sum of their counts, after sorting by a hash."""
    order = np.argsort(reduce(pair_hash, phrases.T))
    phrases, counts = phrases[order], counts[order]
    new = np.flatnonzero(np.concatenate(([True], (phrases[1:] != phrases[:-1]).any(1))))
    return phrases[new], np.add.reduceat(counts, new)


def _frontier(words: DataFrame, wanted: int) -> DataFrame:
    """Per language the highest count that the frontier takes in: (lang, reach), reach null where it takes in all words.

    It rises in doublings until `wanted` words are in.
    """
    steps = words.groupBy("lang", F.floor(F.log2("f")).cast("int").alias("step")).agg(F.count(F.lit(1)).alias("held"))
    so_far = F.sum("held").over(Window.partitionBy("lang").orderBy("step"))
    # Languages have a few dozen steps each.
    return (steps.withColumn("so_far", so_far).groupBy("lang")
            .agg(F.min(F.when(F.col("so_far") >= wanted, F.col("step"))).alias("step"), F.max("step").alias("last"))
            .select("lang", F.when(F.col("step") < F.col("last"), F.expr("shiftleft(2L, step) - 1")).alias("reach")))


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases in no longer one as frequent, with the counts at their weakest cut: (words, lang, a, l, r, n, score).

    totals: (lang, n, reach). Phrases that start or end with a word beyond
    reach are left out: some of their parts weren't counted.
    """
    parts = phrases.unionByName(words.select(F.array("hash").alias("words"), "f"))
    longer = phrases.where(F.size("words") > 2)
    inner = longer.select(F.expr("slice(words, 1, size(words) - 1)").alias("words"), "f").unionByName(
        longer.select(F.expr("slice(words, 2, size(words) - 1)").alias("words"), "f"))
    whole = phrases.join(inner, ["words", "f"], "left_anti").withColumnRenamed("f", "a")
    cuts = whole.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    left = parts.select(F.col("words").alias("first"), F.col("f").alias("l"))
    right = parts.select(F.col("words").alias("rest"), F.col("f").alias("r"))
    cuts = (cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words))"))
            .join(left, "first").join(right, "rest").drop("first", "rest"))
    languages = words.select(F.col("hash").alias("start"), "lang")
    cuts = cuts.withColumn("start", F.col("words")[0]).join(languages, "start").join(broadcast_if_small(totals), "lang")

    # The products can pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div "
                                           "(cast(l as decimal(16,0)) * cast(r as decimal(16,0)))"))
    beyond = F.max(((F.col("k") == 1) & (F.col("l") > F.col("reach")))
                   | ((F.col("k") == F.size("words") - 1) & (F.col("r") > F.col("reach")))).alias("beyond")
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return (cuts.groupBy("words", "a", "lang", "n").agg(weakest, beyond).where(~F.coalesce("beyond", F.lit(False)))
            .select("words", "lang", "a", "cut.l", "cut.r", "n", "cut.score"))


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """`phrases` with their text in a column `phrase`."""
    each = phrases.select("words", F.posexplode("words").alias("place", "hash")).join(words.select("hash", "word"), "hash")
    texts = each.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    return phrases.join(texts.select("words", F.concat_ws(" ", "spelled.word").alias("phrase")), "words")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, frontier_words: int = 20_000) -> DataFrame:
    """The `best` phrases of each language by how much more often they occur than their parts suggest.

    docs: lang and text. Letters A-Z count as a-z. Phrases have 2 to 5 words
    between punctuation marks and line breaks, and occur `least` times or
    more in their language. With a occurrences, cut into parts with l and r
    occurrences, a phrase scores floor(1000 a n / (l r)); its lowest cut
    counts, of equal ones the first. A phrase that only occurs within one and
    the same longer phrase is left out.

    frontier_words: how many of a language's rarest words the search starts
    with; four times as many each time that this doesn't settle the report.
    It changes the work, not the result.

    Texts without a language are of the language `und`. Null and empty texts
    have no words, repeated rows count again, and an empty table gives none.
    Phrases equal in score are sorted by a, then by their bytes.

    Returns (lang, rank, phrase, a, l, r, n, score).
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return stage(df, scratch_folder(spark, name))

    every_word = written(_word_counts(docs), "words")
    words = every_word.where(F.col("f") >= least)
    totals = written(every_word.groupBy("lang").agg(F.sum("f").alias("n")), "word-totals")
    frequent = _filter(words)
    open_languages = totals.select("lang")
    settled = None
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    while True:
        reach = totals.join(open_languages, "lang").join(_frontier(words, frontier_words), "lang")
        reach = written(reach, "reach")
        known = words.join(broadcast_if_small(reach.select("lang", "reach")), "lang")
        frontier = _filter(known.where("reach is null or f <= reach"))
        pairs = written(_phrase_counts(docs, range(2, 3), frequent, frontier, None, least), "pairs")
        longer = _phrase_counts(docs, range(3, LONGEST + 1), frequent, frontier, _filter(_pair_hashes(pairs)), least)
        phrases = written(pairs.unionByName(longer), "phrases")
        ranked = (_spelled(_scored(phrases, words, reach), words)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
                  .where(F.col("rank") <= best))
        ranked = written(ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "ranked")
        last = ranked.where(F.col("rank") == best).select("lang", F.col("score").alias("last"))
        # A phrase with a word beyond reach scores 1000 n / (reach + 1) at most.
        unsettled = (reach.join(last, "lang", "left")
                     .where("reach is not null and (last is null or last <= (1000 * n) div (reach + 1))").select("lang"))
        unsettled = written(unsettled, "open-languages")
        done = ranked.join(broadcast_if_small(unsettled), "lang", "left_anti").select(*ranked.columns)
        settled = done if settled is None else settled.unionByName(done)
        if unsettled.isEmpty():
            return settled
        open_languages, frontier_words = unsettled, 4 * frontier_words


def _pair_hashes(pairs: DataFrame) -> DataFrame:
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (column.to_numpy().view(np.uint64) for column in batch.columns)
            yield pa.record_batch({"hash": pair_hash(first, second).view(np.int64)})

    return pairs.select(F.col("words")[0], F.col("words")[1]).mapInArrow(combine, "hash long")


def collocations_of(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents of `folder`."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
