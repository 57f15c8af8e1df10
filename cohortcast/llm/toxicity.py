"""Score texts for toxicity by their nearest labelled examples.

A bounded sample of labelled documents gives the examples and the terms: words
and beginnings of words that differ clearly in frequency between toxic and
clean ones. How common a term is, is counted over all documents. A text is
then compared with the examples by the exact cosine of TF-IDF vectors. An
inverted index keeps the largest weight of each term in each block of
examples, so that blocks which cannot hold a nearest example are skipped.
The nearest examples vote with their similarity and are the evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.sources.sinks import scratch_folder, stage

# Labelled documents of each class to learn from.
SAMPLE_PER_CLASS = 3000
# A term needs this many sampled documents and this log-likelihood ratio between the classes.
LEAST_DOCUMENTS = 4
LEAST_RATIO = 20.0
PREFIXES = (4, 5, 6)
EDGES = ".,;:!?\"'()[]{}*-_<>|"

NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
# Weight of the share of toxic documents overall, against similarities that sum to NEIGHBOURS at most.
PRIOR_WEIGHT = 0.2

# Documents that one task scores.
SCORED_AT_ONCE = 10_000
MEMO_WORDS = 500_000


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, which stay when a word is inflected."""
    word = word.strip(EDGES)
    return [word, *[word[:n] + "~" for n in PREFIXES if len(word) > n]] if word else []


class _TermMemo(dict):
    """For each word as written, the numbers of its chosen terms or None."""

    def __init__(self, terms: dict[str, int]) -> None:
        super().__init__()
        self._terms = terms

    def __missing__(self, word: str) -> tuple[int, ...] | None:
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = self[word] = tuple(self._terms[t] for t in word_terms(word) if t in self._terms) or None
        return found


def _choose_terms(sample: DataFrame) -> list[str]:
    """Terms of the sample (text, toxic) whose frequency tells the classes apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set((text.as_py() or "").lower().split())
                terms = sorted({term for word in words for term in word_terms(word)})
                yield pa.record_batch({"term": pa.array(terms, pa.string()),
                                       "toxic": pa.array([toxic] * len(terms), pa.int64())})

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return []
    counts = (sample.select("text", "toxic").mapInArrow(count, "term string, toxic long")
              .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
              .where(F.col("n") >= LEAST_DOCUMENTS))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, t, share = F.col("n"), F.col("t"), toxic / total
    absent, absent_toxic = total - n, toxic - t
    ratio = 2 * (part(t, n * share) + part(n - t, n * (1 - share))
                 + part(absent_toxic, absent * share) + part(absent - absent_toxic, absent * (1 - share)))
    return sorted(row.term for row in counts.where(ratio >= LEAST_RATIO).select("term").collect())


def _count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, terms, counts): the chosen terms of every whole text."""
    numbers = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _TermMemo(numbers.value)
        for batch in batches:
            found = [sorted(Counter(term for each in filter(None, map(memo.__getitem__, (text.as_py() or "").lower().split()))
                                    for term in each).items()) for text in batch.column(1)]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "terms": pa.array([[term for term, _ in each] for each in found], pa.list_(pa.int32())),
                "counts": pa.array([[n for _, n in each] for each in found], pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, terms array<int>, counts array<int>")


def _document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many texts each term occurs. Every task adds its texts up in one array."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        found = np.flatnonzero(total)
        yield pa.record_batch({"term": found, "n": total[found]})

    common = np.zeros(terms, np.int64)
    for row in counted.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        common[row.term] = row.n
    return common


class ExampleIndex:
    """Exact nearest examples by cosine, from postings with the largest weight of each block."""

    def __init__(self, vectors: list[tuple[list[int], list[int]]], labels: list[int], ids: list[int], idf: np.ndarray,
                 weights: tuple[float, float], prior: float) -> None:
        self.idf, self.prior = idf, prior
        # Alike examples side by side make blocks that can be skipped.
        order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0], ids[i]))
        self.labels = np.array([labels[i] for i in order])
        self.ids = np.array([ids[i] for i in order])
        self.votes = np.array(weights)[self.labels] if order else np.empty(0)
        self.blocks = -(-len(order) // BLOCK_EXAMPLES)
        self.most = np.zeros((len(idf), self.blocks), np.float32)
        postings: dict[int, list[tuple[int, float]]] = {}
        for place, i in enumerate(order):
            for term, w in zip(*(x.tolist() for x in self.vector(*vectors[i])), strict=True):
                postings.setdefault(term, []).append((place, w))
                block = place // BLOCK_EXAMPLES
                self.most[term, block] = max(self.most[term, block], np.nextafter(np.float32(w), np.float32(2)))
        self.postings = {term: tuple(map(np.array, zip(*p, strict=True))) for term, p in postings.items()}

    def vector(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(terms, np.int64)
        weight = (1 + np.log(np.array(counts, float))) * self.idf[terms]
        return terms, weight / max(np.sqrt((weight ** 2).sum()), 1e-12)

    def nearest(self, terms: list[int], counts: list[int], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The k largest cosines above 0 as (cosine, place), ties to the earlier place."""
        numbers, weight = self.vector(terms, counts)
        used = [(*self.postings[t], w) for t, w in zip(numbers.tolist(), weight.tolist(), strict=True) if t in self.postings]
        if not used:
            return []
        places = np.concatenate([p for p, _, _ in used])
        parts = np.concatenate([w * weights for _, weights, w in used])
        bound = weight @ self.most[numbers]
        # The most promising block gives a threshold; blocks bounded below it are skipped.
        first = int(bound.argmax())
        inside = places // BLOCK_EXAMPLES
        near = np.bincount(places[inside == first] % BLOCK_EXAMPLES, parts[inside == first], BLOCK_EXAMPLES)
        least = np.partition(near, -k)[-k]
        open_blocks = bound >= least * (1 - 1e-9)
        if not open_blocks.all():
            keep = open_blocks[inside]
            places, parts = places[keep], parts[keep]
        cosine = np.bincount(places, parts)
        found = np.flatnonzero(cosine > 0)
        if len(found) > k:
            found = found[cosine[found] >= np.partition(cosine[found], -k)[-k]]
        return sorted(zip(cosine[found].tolist(), found.tolist(), strict=True), key=lambda f: (-f[0], f[1]))[:k]

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the ids of the examples that say so."""
        near = self.nearest(terms, counts) if terms and self.blocks else []
        places = [place for _, place in near]
        votes = np.array([cosine for cosine, _ in near]) * self.votes[places]
        toxic = float(votes[self.labels[places] == 1].sum()) if places else 0.0
        total = float(votes.sum()) if places else 0.0
        return (toxic + self.prior * PRIOR_WEIGHT) / (total + PRIOR_WEIGHT), self.ids[places].tolist() if places else []


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text of `docs` (doc_id long, text string).

    labels: (doc_id long, toxic int) to learn from, 1 or 0; other values and
    documents without text are ignored. At most `sample_per_class` labelled
    documents of each class are learned from, chosen by a hash of their id.

    Returns (doc_id, score, evidence): score is a probability, evidence the
    ids of the nearest examples. A text without telling terms, empty or null
    included, gets the share of toxic documents among labelled ones like it.
    Without labels of both classes every score is that share, or 0.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
              for label in (0, 1)]
    # At most 2 * sample_per_class rows.
    sample = F.broadcast(stage(chosen[0].unionByName(chosen[1]), scratch_folder(spark, "sample")))
    texts = stage(docs.select("doc_id", "text").join(sample, "doc_id"), scratch_folder(spark, "examples"))
    # Copies of one text would make each of its words look telling.
    terms = _choose_terms(texts.dropDuplicates(["text"]))
    counted = stage(_count_terms(docs, terms), scratch_folder(spark, "terms"))
    number = counted.count()
    idf = np.log((1 + number) / (1 + _document_frequencies(counted, len(terms)))) + 0.1
    examples = counted.join(sample, "doc_id").collect()
    taken = Counter(row.toxic for row in examples)
    # A sampled document stands for so many labelled ones of its class.
    weights = tuple(sizes.get(label, 0) / max(taken[label], 1) for label in (0, 1))
    silent = [weights[label] * sum(1 for row in examples if row.toxic == label and not row.terms) for label in (0, 1)]
    with_terms = [row for row in examples if row.terms]
    index = spark.sparkContext.broadcast(ExampleIndex(
        [(row.terms, row.counts) for row in with_terms], [row.toxic for row in with_terms],
        [row.doc_id for row in with_terms], idf, weights, silent[1] / max(sum(silent), 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple] = {}
        for batch in batches:
            rows = []
            for terms, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                key = (tuple(terms), tuple(counts))
                if key not in found:
                    if len(found) >= MEMO_WORDS // 10:
                        found.clear()
                    found[key] = index.value.score(terms, counts)
                rows.append(found[key])
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array([s for s, _ in rows], pa.float64()),
                                   "evidence": pa.array([e for _, e in rows], pa.list_(pa.int64()))})

    # The counts are small beside the texts, so few tasks would read them.
    spread = counted.repartition(-(-max(number, 1) // SCORED_AT_ONCE))
    return spread.mapInArrow(score, "doc_id long, score double, evidence array<long>")


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores learned outside the test fold: doc_id, held_out, score, predicted, evidence."""
    return (score_toxicity(docs, labels.where(~in_test_fold()))
            .select("doc_id", in_test_fold().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def toxicity_report_of(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents in `folder`, learned from its labels."""
    return toxicity_report(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
