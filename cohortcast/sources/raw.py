"""Readers for the four raw exports of the streaming service.

Every table is read with a fixed schema, never an inferred one: inference
costs an extra pass over the data and binds columns by guesswork. Exports
come either as Parquet or as headerless CSV (as the service exports them).
Both give the same columns; only notification ids, which the CSV exports
write as decimal text (`9563.0`), stay text there until cleaning reads them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortcast.functions.ids import parse_id

PLAYS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

SONG_ARTISTS_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
])

NOTIFICATION_ARTISTS_SCHEMA = T.StructType([
    T.StructField("notification_id", T.LongType()),
    T.StructField("artist_id", T.StringType()),
])

NOTIFICATION_CLICKS_SCHEMA = T.StructType([
    T.StructField("notification_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

NOTIFICATION_DELIVERIES_SCHEMA = T.StructType([
    T.StructField("notification_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("day", T.StringType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "plays": PLAYS_SCHEMA,
    "song_artists": SONG_ARTISTS_SCHEMA,
    "notification_artists": NOTIFICATION_ARTISTS_SCHEMA,
    "notification_clicks": NOTIFICATION_CLICKS_SCHEMA,
    "notification_deliveries": NOTIFICATION_DELIVERIES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

RAW_TABLES = ("plays", "song_artists", "notification_artists", "notification_clicks")

# Text comes back as it was written: spaces, doubled quotes and line breaks
# included. An empty field is null, a quoted empty one is empty text.
CSV_OPTIONS = {
    "header": False, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    # Only a value that no text has tells null from empty text.
    "nullValue": "\x00null", "mode": "PERMISSIVE",
}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table inside a folder of exports (`<dir>/<name>.parquet` or `.csv`)."""
    return os.path.join(source_dir, f"{name}.{fmt}")


def csv_schema(name: str) -> T.StructType:
    """The columns of a CSV export: those of the table, with notification ids as text."""
    return T.StructType([T.StructField(f.name, T.StringType() if f.name == "notification_id" else f.dataType)
                         for f in SCHEMAS[name]])


def table_glob(source_dir: str, name: str) -> str:
    """A glob matching exactly `<dir>/<name>.parquet`.

    The file stream source watches a folder; a glob lets it follow one file
    of a folder of exports.
    """
    return os.path.join(source_dir, "{" + f"{name}.parquet" + "}")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema.

    `fmt` is 'parquet' or 'csv' (headerless, columns by position). Paths may be
    files, folders or globs on any Hadoop file system. A CSV file is read by
    one task, since a line break may lie within a text: export large tables
    as many files.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if fmt == "csv":
        # Bad values become nulls; the cleaning layer decides what to keep.
        return spark.read.schema(csv_schema(name)).options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass(frozen=True)
class RawInputs:
    """The raw tables of one export folder, as lazy DataFrames."""

    plays: DataFrame
    song_artists: DataFrame
    notification_artists: DataFrame
    notification_clicks: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_inputs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawInputs:
    """Read the four raw tables of a folder holding `<name>.parquet` or `<name>.csv` exports."""
    return RawInputs(**{n: read_table(spark, table_path(source_dir, n, fmt), n, fmt) for n in RAW_TABLES})


def read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the log of sent notifications (notification_id, user_id, day) of an export folder."""
    return read_table(spark, table_path(source_dir, "notification_deliveries"), "notification_deliveries")


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `embeddings` table (vec_id, embedding) of an export folder."""
    return read_table(spark, table_path(source_dir, "embeddings"), "embeddings")


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read a raw table as a stream of files arriving in a folder (or one file, or a glob)."""
    reader = spark.readStream.schema(SCHEMAS[name] if fmt != "csv" else csv_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        rows = reader.options(**CSV_OPTIONS).csv(path)
        # Streams have no cleaning of their own for ids.
        return rows.withColumn("notification_id", parse_id("notification_id")) if "notification_id" in rows.columns else rows
    return reader.format(fmt).load(path)
