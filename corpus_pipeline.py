"""Prepare a folder of documents for training, from raw texts to packed sequences.

Each stage takes (spark, docs, folder) and returns the documents that stay,
with all their columns; the last returns where their tokens lie in the
training sequences. Tables between stages are written to the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.decontaminate import contamination
from cohortcast.llm.jaccard_join import similar_documents
from cohortcast.llm.packing import packed_documents
from cohortcast.llm.secrets import scan_secrets
from cohortcast.llm.toxicity import score_toxicity
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.sources.sinks import scratch_folder, stage

REDACTED = "[secret]"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` but those whose doc_id is in `rejected`."""
    rejected = stage(rejected.select("doc_id"), scratch_folder(docs.sparkSession, "rejected"))
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scores = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, scores.where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return _without(docs, similar_documents(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    report = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, report.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts; n_chars follows the new text.

    Secrets go back to their text by a hash of id and text, so that repeated
    rows stay as many as they were and rows that share an id keep their own.
    """
    columns, schema = docs.columns, docs.schema
    docs = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = scan_secrets(docs.withColumn("doc_id", F.col("_key"))).where(F.size("secrets") > 0)
    found = stage(found.select(F.col("doc_id").alias("_key"), F.expr("transform(secrets, s -> struct(s.start, s.end))").alias("_spans"))
                  .distinct(), scratch_folder(spark, "secrets"))

    def redact(batches):
        for rows in batches:
            rows["text"] = [_redacted(text, spans) for text, spans in zip(rows["text"], rows["_spans"], strict=True)]
            yield rows[columns].assign(n_chars=rows["text"].map(len))

    found = broadcast_if_small(found)
    changed = docs.join(found, "_key").mapInPandas(redact, schema)
    return docs.join(found, "_key", "left_anti").select(*columns).unionByName(changed)


def _redacted(text: str, spans) -> str:
    kept, place = [], 0
    for span in spans:
        # Spans are sorted by their start; one may lie within another.
        if span["start"] >= place:
            kept += [text[place:span["start"]], REDACTED]
        place = max(place, span["end"])
    return "".join(kept) + text[place:]


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), scratch_folder(spark, name.replace(" ", "-")))
    return docs
