"""Find credentials in texts and tell live ones from examples by who has them.

Patterns give the candidates. Whether one is a live credential shows in the
whole corpus: an example is copied by many owners into many repositories, a
real key stays with its owner. So candidates are counted by distinct owners
and repositories over all documents. Strings without a telling form are taken
for secrets only if they look random and stay with few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.joins import broadcast_if_small
from cohortcast.sources.sinks import scratch_folder, stage

# In the order of spans that start at the same place.
KINDS = ("assign", "access", "hex", "opaque")

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
# Everything but an assignment lies in an unbroken run of at least this many characters.
LONG_RUN = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")

SHORTEST_VALUE, SHORTEST_ACCESS_KEY, SHORTEST_HEX, SHORTEST_OPAQUE = 8, 16, 32, 24
# Bits a character from which a string looks random.
RANDOM_BITS = 3.5

FINDINGS = "array<struct<kind: string, start: int, end: int, secret: string, random: boolean>>"


def _bits(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str) -> list[dict]:
    """Possible secrets of a text, by start and kind; `secret` is a digest of the value."""
    found = []

    def add(kind: str, start: int, end: int, value: str) -> None:
        found.append({"kind": kind, "start": start, "end": end, "random": _bits(value) >= min(RANDOM_BITS, math.log2(len(value)) - 0.5),
                      "secret": hashlib.blake2b(value.encode(), digest_size=16).hexdigest()})

    if "=" in text or ":" in text:
        for match in ASSIGNMENT.finditer(text):
            if len(match[2]) >= SHORTEST_VALUE:
                add("assign", *match.span(), match[2])
    for run in LONG_RUN.finditer(text):
        known = False
        for kind, pattern, least in (("access", ACCESS_KEY, SHORTEST_ACCESS_KEY), ("hex", HEX, SHORTEST_HEX)):
            for match in pattern.finditer(text, *run.span()):
                if len(match[0]) >= least:
                    known = True
                    add(kind, *match.span(), match[0])
        value = run[0]
        if not known and len(value) >= SHORTEST_OPAQUE and re.search("[0-9]", value) \
                and re.search("[A-Z]", value) and re.search("[a-z]", value) and _bits(value) >= RANDOM_BITS:
            add("opaque", *run.span(), value)
    return sorted(found, key=lambda f: (f["start"], KINDS.index(f["kind"])))


def scan_secrets(docs: DataFrame, repository: str = "source", owner: str = "source", most_owners: int = 2) -> DataFrame:
    """Secrets of every document, with how widely each is copied.

    docs: (doc_id long, text string) and the columns named by `repository`
    and `owner`, which may be one. A null text counts as empty; a null owner or
    repository counts as none. A secret found at more than `most_owners`
    owners is an example. Repeated rows, and rows that share an id, are
    documents of their own; an empty table gives none.

    Returns (doc_id, secrets): an array of kind, start and end in characters,
    secret (a digest), owners, repositories and live (looks random and isn't
    an example), in the order of the text.
    """
    spark = docs.sparkSession

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("secret", pa.string()), ("random", pa.bool_())]))
        for batch in batches:
            found = pa.array([candidates(text.as_py() or "") for text in batch.column(3)], kind)
            yield pa.record_batch([*batch.columns[:3], found], names=["doc_id", "owner", "repository", "found"])

    rows = docs.select("doc_id", F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), "text")
    scanned = stage(rows.mapInArrow(search, f"doc_id long, owner string, repository string, found {FINDINGS}")
                    .withColumn("row", F.monotonically_increasing_id()),
                    scratch_folder(spark, "candidates"))
    each = scanned.where(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
    census = stage(each.groupBy("secret").agg(F.count_distinct("owner").alias("owners"),
                                              F.count_distinct("repository").alias("repositories")),
                   scratch_folder(spark, "owners"))
    judged = (each.join(broadcast_if_small(census), "secret")
              .withColumn("live", F.col("random") & (F.col("owners") <= most_owners))
              .where(F.col("live") | (F.col("kind") != "opaque"))
              .withColumn("place", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
              .groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "place", "kind", "end", "secret", "owners",
                                                        "repositories", "live"))).alias("secrets")))
    nothing = F.array().cast(judged.schema["secrets"].dataType)
    return scanned.select("doc_id", "row").join(judged, "row", "left").select(
        "doc_id", F.coalesce("secrets", nothing).alias("secrets"))


def secret_report(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """Per document, how many secrets of each kind it has and where.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of
    these kinds), spans (all, as kind:start:end joined by commas), n_live and
    n_example.
    """
    def number(condition: str):
        return F.expr(f"cast(size(filter(secrets, s -> {condition})) as long)")

    def spans(secrets: str):
        return F.expr(f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return scan_secrets(docs, repository, owner).select(
        "doc_id", *[number(f"s.kind = '{kind}'").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(spans("filter(secrets, s -> s.kind <> 'opaque')"), 256).alias("base_sha256"),
        spans("secrets").alias("spans"), number("s.live").alias("n_live"), number("not s.live").alias("n_example"))


def secret_report_of(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the documents in `folder`; their source is repository and owner."""
    return secret_report(spark.read.parquet(f"{folder}/documents.parquet"))
