"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of word
n-grams reaches a threshold. The join finds every link between different
sets, up to links implied by others: its classes are the connected
components of all links.

1. Each document becomes a set of 64-bit gram hashes. Documents with equal sets
   are one node from here on.
2. Each node gets a bitmap of hashed bits and a *prefix*: the few grams of which
   two linked sets must share one. Grams common in the corpus come last in the
   order behind the prefixes, so that shared boilerplate doesn't bring
   documents together.
3. Every node is compared with the first node that shares one of its prefix
   grams. That links large groups of copies in linear time.
4. Where a gram still joins nodes of different components, they meet in tiles
   of bounded size. The nodes of a common gram are banded by set size, and only
   neighbouring bands meet. The bit counts bound the overlap of a pair from
   above, and only pairs that can reach the threshold go on.
5. Whatever passes is decided by intersecting the sorted sets.

Texts are hashed again where sets are needed, which takes less room than to keep
the sets. Sets are compared by hash: with 64 bits, unequal grams of two documents that
meet are taken for equal about once in 10^13 pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components
from cohortcast.llm.words import SPACE_SEPARATED, find_words, gram_hashes, mix, text_slices
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.sources.sinks import scratch_folder, stage

# Grams are counted by hash in this many counters: a fixed size, whatever the corpus.
COUNTERS = 1 << 20
COUNTERS_PER_ROW = 1 << 12
# Many nodes go to several tiles, so they take a short bitmap along. Pairs that
# pass are bounded again by bitmaps of at least 8 bits a gram.
TILE_BITMAP_BYTES = 128
# Nodes on one side of a tile.
TILE_NODES = 512
# Rows of tiles that one call compares.
HAND_ROWS = 20_000

# Grams gathered before they are counted together.
GRAMS_AT_ONCE = 1 << 20

_COUNTER_SHIFT = np.uint64(64 - (COUNTERS - 1).bit_length())


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> _COUNTER_SHIFT).astype(np.int64)


def _gram_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct gram hashes of each text; of all its words as one gram where it has fewer."""
    for _, data, offsets in text_slices(column):
        words = find_words(data, offsets, SPACE_SEPARATED)
        grams = gram_hashes(words.hashes, length)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - start >= length:
                yield np.unique(grams[start:end - length + 1])
            else:
                yield gram_hashes(words.hashes[start:end], end - start) if end > start else grams[:0]


class _Stored:
    """Tables written to the shared folder for the length of a block."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._folders = spark, []

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        self._folders.append(scratch_folder(self._spark, name))
        return stage(df, self._folders[-1])

    def __enter__(self) -> _Stored:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _count_grams(docs: DataFrame, length: int) -> np.ndarray:
    """In how many texts the grams of each counter occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for grams in _gram_sets(batch.column(0), length):
                waiting.append(grams)
                size += len(grams)
                if size >= GRAMS_AT_ONCE:
                    total += np.bincount(_counter(np.concatenate(waiting)), minlength=COUNTERS)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(_counter(np.concatenate(waiting)), minlength=COUNTERS)
        rows = total.astype("<u4").reshape(-1, COUNTERS_PER_ROW)
        yield pa.record_batch({"slot": pa.array(range(len(rows)), pa.int32()),
                               "counts": pa.array([row.tobytes() for row in rows], pa.binary())})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS_PER_ROW, np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, "<u4")
        yield pd.DataFrame({"slot": [key[0]], "counts": [total.astype("<i8").tobytes()]})

    schema = "slot int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slot").applyInPandas(add, schema).collect()
    counts = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
    for row in rows:
        counts[row["slot"]] = np.frombuffer(row["counts"], "<i8")
    return counts.reshape(-1)


def _name_sets(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, size, set_high, set_low): equal sets have equal names."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(grams), int(grams.sum().view(np.int64)), int(mix(grams).sum().view(np.int64))) if len(grams) else (0, None, None)
                    for grams in _gram_sets(batch.column(1), length)]
            columns = zip(*rows, strict=True) if rows else ([],) * 3
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                  names=["doc_id", "size", "set_high", "set_low"])

    return docs.select("doc_id", "text").mapInArrow(name, "doc_id long, size long, set_high long, set_low long")


def _bitmap(grams: np.ndarray, size: int) -> bytes:
    """`size` bytes with a bit set for each gram; the halves of a bitmap, laid over each other, are the next shorter one."""
    bits = np.zeros(size * 8, bool)
    bits[(mix(grams) & np.uint64(size * 8 - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(node, size, bits, prefix) of documents that have words."""
    counts = _count_grams(docs, length)
    # How common a gram is, in doublings of the mean: the order starts with the rare ones.
    common = np.log2(1 + counts / max(counts.mean(), 1)).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bits, prefixes = [], [], []
            for grams in _gram_sets(batch.column(1), length):
                # Linked sets share at least this share of the larger one, so one
                # gram among the first size - share + 1 of either.
                needed = len(grams) - -(-len(grams) * percent // 100) + 1
                order = np.argsort(shared.value[_counter(grams)], kind="stable")[:needed]
                sizes.append(len(grams))
                bits.append(_bitmap(grams, TILE_BITMAP_BYTES))
                prefixes.append(grams[order].view(np.int64))
            yield pa.record_batch({"node": batch.column(0), "size": pa.array(sizes, pa.int64()), "bits": pa.array(bits, pa.binary()),
                                   "prefix": pa.array(prefixes, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(describe, "node long, size long, bits binary, prefix array<long>")


def _most_alike(size_a: np.ndarray, size_b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds from the bit counts: the largest intersection and the smallest union that two sets can have.

    Each bit that only one set has stands for a gram that the other lacks.
    """
    only_a = np.bitwise_count(bits_a & ~bits_b).sum(-1, dtype=np.int64)
    only_b = np.bitwise_count(bits_b & ~bits_a).sum(-1, dtype=np.int64)
    both = np.minimum(size_a - only_a, size_b - only_b)
    return both, size_a + size_b - both


def _bitmaps(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def _possible(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Which pairs (size_a, size_b, bits_a, bits_b) can reach the threshold by their bit counts."""
    possible = np.zeros(len(rows), bool)
    widths = np.stack([rows[c].map(len).to_numpy() for c in ("bits_a", "bits_b")], 1)
    for width in np.unique(widths, axis=0):
        same = (widths == width).all(1)
        # Of two lengths, the longer bitmap is folded to the shorter one.
        one, other = (np.bitwise_or.reduce(_bitmaps(rows.loc[same, c]).reshape(same.sum(), -1, width.min() // 8), 1)
                      for c in ("bits_a", "bits_b"))
        both, union = _most_alike(rows.loc[same, "size_a"].to_numpy(), rows.loc[same, "size_b"].to_numpy(), one, other)
        possible[same] = 100 * both >= percent * union
    return possible


def _confirm(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that reach the threshold: bit counts first, then the sets themselves."""

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.loc[_possible(rows, percent), ["a", "b"]]

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bits = [], []
            for grams in _gram_sets(batch.column(1), length):
                sizes.append(len(grams))
                bits.append(_bitmap(grams, max(TILE_BITMAP_BYTES, 1 << (len(grams) - 1).bit_length())))
            yield pa.record_batch({"node": batch.column(0), "size": pa.array(sizes, pa.int64()), "bits": pa.array(bits, pa.binary())})

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.tobytes() for grams in _gram_sets(batch.column(1), length)]
            yield pa.record_batch({"node": batch.column(0), "grams": pa.array(sets, pa.binary())})

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def beside(df: DataFrame, table: DataFrame, side: str) -> DataFrame:
        return df.join(table.select(*[F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in table.columns]), side)

    with _Stored(pairs.sparkSession) as stored:

        def texts_of(pairs: DataFrame) -> DataFrame:
            """The texts of the nodes of `pairs`; few nodes are looked up without a shuffle of the texts."""
            nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "nodes-of-pairs")
            return docs.select("doc_id", "text").join(broadcast_if_small(nodes), "doc_id", "left_semi")

        pairs = stored(pairs, "pairs")
        needed = stored(texts_of(pairs).mapInArrow(bitmaps, "node long, size long, bits binary"), "bitmaps")
        possible = stored(beside(beside(pairs, needed, "b"), needed, "a").mapInPandas(bounded, "a long, b long"), "bounded-pairs")
        sets = stored(texts_of(possible).mapInArrow(gram_sets, "node long, grams binary"), "sets")
        links = beside(beside(possible, sets, "b"), sets, "a").mapInArrow(intersect, "a long, b long")
        return stage(links, scratch_folder(pairs.sparkSession, "links"))


def _compare_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, alike) of nodes in different components that share a gram and can reach the threshold.

    `alike` is the highest similarity that their bit counts allow.
    `members` has (gram, node, size, bits, component) and is stored. A gram of
    up to TILE_NODES nodes is one tile. The nodes of a more common one are
    banded by size, so that sets of bands that aren't neighbours can't link, and
    each band is dealt to blocks of about TILE_NODES. Each pair of blocks of the
    same or of neighbouring bands is a tile. Tiles are compared many at a time.
    """
    hands = members.count() // HAND_ROWS + 1
    # A little wider than the threshold asks for, as logarithms are rounded.
    width = math.log(100 / min(percent, 99)) * (1 + 1e-9)
    banded = members.withColumn("band", F.floor(F.log("size") / width).cast("int"))
    # At most one row for TILE_NODES members: a common gram isn't gathered in one task.
    bands = (banded.groupBy("gram", "band").agg(F.count("*").alias("nodes")).groupBy("gram")
             .agg(F.sum("nodes").alias("nodes"), F.map_from_entries(F.collect_list(F.struct(
                 "band", F.ceil(F.col("nodes") / TILE_NODES).cast("int")))).alias("blocks"))
             .where(F.col("nodes") > TILE_NODES).select("gram", "blocks"))
    partners = """flatten(transform(filter(array(band - 1, band, band + 1), b -> map_contains_key(blocks, b)), b ->
                  transform(sequence(1, blocks[b]), i -> struct(b as band, i as part))))"""
    dealt = (banded.join(broadcast_if_small(bands), "gram", "left")
             .withColumn("block", F.struct("band", F.expr("1 + pmod(xxhash64(node), try_element_at(blocks, band))").cast("int").alias("part")))
             .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array("block")).otherwise(F.expr(partners))))
             .withColumn("tile", F.when(F.col("blocks").isNull(), F.xxhash64("gram")).otherwise(
                 F.xxhash64("gram", F.least("block", "other"), F.greatest("block", "other"))))
             .withColumn("block", F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(F.xxhash64("block")))
             .withColumn("hand", F.pmod("tile", F.lit(hands)))
             .select("hand", "tile", "block", "node", "size", "bits", "component"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tile", "size"], ignore_index=True)
        node, size, component, block = (rows[c].to_numpy() for c in ("node", "size", "component", "block"))
        bits = _bitmaps(rows["bits"])
        tile = rows["tile"].to_numpy()
        # Two blocks that differ meet in a tile of their own, where pairs within a block are left out.
        tile_starts = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1])))
        mixed = np.repeat(np.minimum.reduceat(block, tile_starts) != np.maximum.reduceat(block, tile_starts),
                          np.diff(np.append(tile_starts, len(tile))))
        found = [pd.DataFrame({"a": node[:0], "b": node[:0], "alike": np.empty(0)})]
        first, step = np.arange(len(rows)), 1
        while len(first):
            first = first[first + step < len(rows)]
            second = first + step
            # Sorted by size: once a partner is too large, so are the ones behind it.
            near = (tile[first] == tile[second]) & (size[first] * 100 >= size[second] * percent)
            first, second = first[near], second[near]
            new = (component[first] != component[second]) & (~mixed[first] | (block[first] != block[second]))
            one, other = first[new], second[new]
            both, union = _most_alike(size[one], size[other], bits[one], bits[other])
            keep = 100 * both >= percent * union
            one, other = node[one[keep]], node[other[keep]]
            found.append(pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other), "alike": both[keep] / union[keep]}))
            step += 1
        return pd.concat(found).drop_duplicates(["a", "b"])

    return dealt.groupBy("hand").applyInPandas(compare, "a long, b long, alike double").distinct()


def _between(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different components, with these as component_a and component_b."""
    for side in ("a", "b"):
        of_side = components.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        pairs = pairs.join(of_side, side, "left").withColumn(f"component_{side}", F.coalesce(f"component_{side}", side))
    return pairs.where("component_a <> component_b")


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose sets of word n-grams are alike.

    docs: (doc_id long, text string); other columns are ignored.
    length: words in a gram. percent: Jaccard similarity, in whole percent,
    from which two documents link.

    Words are separated by ASCII white space, with A-Z read as a-z. A text of
    fewer than `length` words has one gram, all of them. A text without words,
    or null, has an empty set and links with nothing.

    Returns one row per document: doc_id, n_shingles (size of its set) and
    component_id (the smallest doc_id that links lead to, its own included).
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return stage(df, scratch_folder(spark, name))

    described = written(_name_sets(docs, length), "described")
    same_set = ["size", "set_high", "set_low"]
    nodes = written(described.where("size > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node")), "nodes")
    with _Stored(spark) as stored:
        # From here on one document stands for all with the same set.
        unlike = docs.join(broadcast_if_small(nodes.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
        single = stored(_describe(unlike, length, percent), "single")
        grams = single.select(F.explode("prefix").alias("gram"), "node")
        shared = stored(grams.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("most"))
                        .where("a <> most").select("gram", "a"), "shared-grams")
        members = stored(grams.join(broadcast_if_small(shared), "gram").join(single.select("node", "size"), "node"), "members")
        hubs = single.select(F.col("node").alias("a"), F.col("size").alias("size_a"))
        pairs = (members.where("node <> a").select("a", F.col("node").alias("b"), "size").distinct().join(hubs, "a")
                 .where(f"100 * least(size, size_a) >= {percent} * greatest(size, size_a)").select("a", "b"))
        links = _confirm(pairs, docs, length, percent)
        components = connected_components(links)

        # Nodes that share a gram but are still apart; where there are only two, they have met.
        labelled = stored(members.join(components, "node", "left")
                          .select("gram", "node", "size", F.coalesce("component", "node").alias("component")), "labelled")
        apart = stored(labelled.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                                    F.count("*").alias("nodes"))
                       .where("least <> most and nodes > 2").select("gram"), "grams-apart")
        if not apart.isEmpty():
            meeting = stored(labelled.join(apart, "gram").join(single.select("node", "bits"), "node"), "apart")
            possible = stored(_compare_tiles(meeting, percent), "possible")
            # The most alike pair of each two components comes first: where it
            # links them, their other pairs need no look at the sets.
            closest = stored(_between(possible, components)
                             .groupBy(F.least("component_a", "component_b"), F.greatest("component_a", "component_b"))
                             .agg(F.max_by(F.struct("a", "b"), F.struct("alike", "a", "b")).alias("pair")).select("pair.*"), "closest")
            for first in (True, False):
                pairs = closest if first else stored(_between(possible, components).select("a", "b")
                                                     .join(closest, ["a", "b"], "left_anti"), "others")
                if not pairs.isEmpty():
                    links = links.unionByName(_confirm(pairs, docs, length, percent))
                    components = connected_components(links)
    classes = (nodes.join(components, "node", "left")
               .select(*same_set, F.coalesce("component", "node").alias("component_id")))
    return (described.select("doc_id", *same_set).join(written(classes, "classes"), same_set, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents_of(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents in `folder` that share 90 % of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), length=3, percent=90)
