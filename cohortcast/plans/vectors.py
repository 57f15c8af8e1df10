"""Vector jobs over the `embeddings` table of an export folder: statistics,
standardisation and clustering of (vec_id, embedding) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import training, vectors
from cohortcast.operators.training import ClusterSettings
from cohortcast.sources.raw import read_embeddings

FIXED_START_CENTERS = 12
FIXED_START_ROUNDS = 5


def _usable(spark: SparkSession, source_dir: str) -> DataFrame:
    return vectors.usable_vectors(read_embeddings(spark, source_dir), "vec_id", "embedding")


def vector_column_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample deviation of every dimension of the usable vectors."""
    return vectors.dimension_stats(_usable(spark, source_dir), "embedding")


def standardize_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable vectors centred and scaled per dimension: (vec_id, scaled)."""
    return vectors.standardize(_usable(spark, source_dir), "embedding").select("vec_id", "scaled")


def kmeans_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means cohorts (k = 300, seed 1) of the standardised vectors: (vec_id, cohort_id)."""
    scaled = standardize_vectors(spark, source_dir)
    return training.cluster_vectors(scaled, "vec_id", "scaled", ClusterSettings())


def kmeans_fixed_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five Lloyd rounds from the vectors of the 12 smallest ids: (vec_id, cohort_id, distance)."""
    usable = _usable(spark, source_dir).persist()
    start = vectors.first_vectors_by_id(usable, "vec_id", "embedding", FIXED_START_CENTERS)
    assigned = vectors.kmeans_fixed_start(usable, "vec_id", "embedding", start, FIXED_START_ROUNDS)
    # The centres are known by now; the assignment itself takes one more scan.
    usable.unpersist()
    return assigned
