"""Store token ids in compressed files that can be read from any position.

Documents are stored in the order of their ids, in shards of a bounded number
of ids. A shard is compressed by a grammar: frequent pairs of neighbouring
ids are replaced by new symbols, again and again, so that a symbol can stand
for a long passage. With the rules a shard stores how many ids each symbol
stands for. A running sum of these lengths finds the symbol at any position,
so a document is read without expanding what lies before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.llm.encoding import encoder
from cohortcast.sources.sinks import scratch_folder

END_ID = 2
SHARD_IDS = 1 << 20
# A pair is worth a rule from this many occurrences on.
LEAST_PAIRS = 16
# Symbols are stored in 16 bits, with rules for the numbers that the ids leave
# free, or in 32 bits if the ids leave none.
SYMBOLS = 1 << 16

SHARDS = ("part int, shard int, n_ids long, doc_ids array<long>, counts array<int>, "
          "first_rule int, rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols until none is left, or no free symbol: returns (symbols, rules).

    Rule i is the pair that symbol first_rule + i stands for; a pair holds only
    ids and earlier symbols. `ids` must be below `first_rule`.
    """
    symbols, rules = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)]
    wide = first_rule >= SYMBOLS
    free = (1 << 32 if wide else SYMBOLS) - first_rule
    word, half = (np.uint64, np.uint64(32)) if wide else (np.uint32, np.uint32(16))
    while len(symbols) > 1 and free:
        pairs = symbols[:-1].astype(word) << half | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(edges)
        # Each round takes half of the free symbols, for the most frequent pairs; the rest is for pairs of new symbols.
        share = -(-free // 2)
        frequent = np.flatnonzero(counts >= LEAST_PAIRS)
        if len(frequent) > share:
            frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:share]])
        if not len(frequent):
            break
        chosen = ordered[edges[frequent]]
        # Most pairs aren't frequent: a table of hashed bits says so at once.
        def slot(pairs: np.ndarray) -> np.ndarray:
            return (pairs ^ pairs >> half).astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(12) if wide \
                else pairs * np.uint32(0x9E3779B1) >> np.uint32(12)

        known = np.zeros(1 << 20, bool)
        known[slot(chosen)] = True
        places = np.flatnonzero(known[slot(pairs)])
        rule = np.minimum(np.searchsorted(chosen, pairs[places]), len(chosen) - 1)
        hit = chosen[rule] == pairs[places]
        places, rule = places[hit], rule[hit]
        # Of pairs that overlap in a row, every other one is replaced.
        starts = np.concatenate(([True], np.diff(places) != 1))
        run = places[starts][np.cumsum(starts) - 1]
        alone = (places - run) % 2 == 0
        places, rule = places[alone], rule[alone]
        symbols[places] = first_rule + sum(map(len, rules)) + rule
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack((chosen >> half, chosen & ((word(1) << half) - word(1))), 1).astype(np.uint32))
        free -= len(chosen)
    return symbols, np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for one, other in rules.tolist():
        lengths.append((lengths[one - first_rule] if one >= first_rule else 1)
                       + (lengths[other - first_rule] if other >= first_rule else 1))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that `symbols` stand for."""
    while len(rules):
        places = np.flatnonzero(symbols >= first_rule)
        if not len(places):
            break
        pairs = rules[symbols[places] - np.uint32(first_rule)]
        size = np.ones(len(symbols), np.int64)
        size[places] = 2
        at = (np.cumsum(size) - size)[places]
        symbols = np.repeat(symbols, size)
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def read_ids(shard: dict, start: int, end: int) -> np.ndarray:
    """Ids start:end of a stored shard; only the symbols that cover them are expanded."""
    first_rule = shard["first_rule"]
    symbols = np.frombuffer(shard["symbols"], "<u2" if first_rule < SYMBOLS else "<u4").astype(np.uint32)
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    size = np.ones(len(symbols), np.int64)
    long = symbols >= first_rule
    size[long] = np.frombuffer(shard["lengths"], "<u4")[symbols[long] - np.uint32(first_rule)]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], rules, first_rule)[start - skipped:end - skipped]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of `docs` (doc_id long, text string) to `path`.

    tokenizer: path of a tokenizer file, readable on every executor. A null
    text counts as empty; every document ends with `end_id`. Documents are
    stored by ascending doc_id: `part` and `shard` number the shards in order.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(tokenizer)
        part, shard = TaskContext.get().partitionId(), 0
        docs, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            first_rule = encoding.vocabulary
            ids = np.frombuffer(b"".join(parts), "<u4")
            symbols, rules = compress(ids, first_rule)
            row = {"part": part, "shard": shard, "n_ids": len(ids), "doc_ids": docs, "counts": [len(p) // 4 for p in parts],
                   "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
                   "lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
                   "symbols": symbols.astype("<u2" if first_rule < SYMBOLS else "<u4").tobytes()}
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.int32(), pa.binary(), pa.binary(), pa.binary())
            return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoding.encode(text.as_py() or "") + end
                docs.append(doc)
                parts.append(ids)
                size += len(ids) // 4
                if size >= SHARD_IDS:
                    yield packed()
                    docs, parts, size, shard = [], [], 0, shard + 1
        if docs:
            yield packed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, SHARDS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: (doc_id, start, n_tokens, ids).

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("part", "shard", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, then one per shard: neither grows with the length of a part.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(F.broadcast(parts), "part").select("part", "shard", (F.col("part_start") + F.coalesce(
        F.sum("n_ids").over(before.partitionBy("part").orderBy("shard")), F.lit(0))).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                data = read_ids(shard, 0, shard["n_ids"]).astype("<u4").tobytes()
                counts = np.array(shard["counts"], np.int64)
                ends = np.cumsum(counts)
                for first in range(0, len(counts), 1000):
                    part = slice(first, first + 1000)
                    ids = [data[4 * s:4 * e] for s, e in zip((ends - counts)[part].tolist(), ends[part].tolist(), strict=True)]
                    yield pa.record_batch({
                        "doc_id": pa.array(shard["doc_ids"][part], pa.int64()), "start": pa.array((ends - counts)[part] + shard["first"]),
                        "n_tokens": pa.array(counts[part]), "ids": pa.array(ids, pa.binary())})

    return (shards.join(F.broadcast(starts), ["part", "shard"])
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_report(docs: DataFrame, tokenizer: str, path: str) -> DataFrame:
    """Write the files and read them back: doc_id, start, n_tokens, ids_crc32."""
    write_token_files(docs, tokenizer, path)
    return (read_token_files(docs.sparkSession, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def token_file_report_of(spark: SparkSession, folder: str) -> DataFrame:
    """Store the documents in `folder` with the word tokenizer of TOKENIZER_DIR, and check the files."""
    return token_file_report(spark.read.parquet(f"{folder}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), scratch_folder(spark, "token-files"))
