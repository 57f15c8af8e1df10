"""Run a whole job over a folder of exports from the command line.

    spark-submit run_cohortcast.py targeting /data/exports /data/out
    python -m cohortcast ingest /data/exports /data/out
    python -m cohortcast targeting-chosen /data/exports /data/out --format csv --notifications 9563,9673

The folder holds `plays.parquet`, `song_artists.parquet`,
`notification_artists.parquet` and `notification_clicks.parquet`, or the same
tables as `.csv`: headerless files, or folders of them. Outputs go
to the output folder and are replaced on a rerun. When the session names no
`spark.checkpoint.dir`, checkpoints go to `<out_dir>/_checkpoints`, which
lives wherever the outputs do.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.training import ClusterSettings, TasteSettings
from cohortcast.plans import ingest, targeting, training
from cohortcast.sources.raw import RawInputs, read_inputs, table_path

Job = Callable[[SparkSession, argparse.Namespace, TasteSettings, ClusterSettings], DataFrame]


def _inputs(spark: SparkSession, args: argparse.Namespace) -> RawInputs:
    return read_inputs(spark, args.source_dir, args.format)


JOBS: dict[str, Job] = {
    "targeting": lambda spark, args, taste, clusters: targeting.run_targeting(
        _inputs(spark, args), args.out_dir, taste=taste, clusters=clusters),
    "targeting-per-user": lambda spark, args, taste, clusters: targeting.run_targeting_per_user(
        _inputs(spark, args), args.out_dir, taste=taste, clusters=clusters),
    "targeting-chosen": lambda spark, args, taste, clusters: targeting.run_chosen_targeting(
        _inputs(spark, args), args.out_dir, args.notifications, taste=taste, clusters=clusters),
    "releases": lambda spark, args, taste, clusters: targeting.run_release_targeting(_inputs(spark, args), args.out_dir),
    "train-cohorts": lambda spark, args, taste, clusters: training.run_cohort_training(
        spark, table_path(args.source_dir, "plays", args.format), args.out_dir, args.format, taste=taste, clusters=clusters),
    "cohort-stability": lambda spark, args, taste, clusters: training.run_cohort_stability(
        spark, table_path(args.source_dir, "plays", args.format), args.out_dir, fmt=args.format, taste=taste, clusters=clusters),
    "ingest": lambda spark, args, taste, clusters: ingest.ingest_raw_inputs(_inputs(spark, args), args.out_dir),
}


def main(argv: list[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="cohortcast", description="Listener cohorts and notification targeting.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder of the raw exports")
    parser.add_argument("out_dir", help="folder for the outputs (replaced on a rerun)")
    parser.add_argument("--k", type=int, default=ClusterSettings.k, help="number of cohorts")
    parser.add_argument("--rank", type=int, default=TasteSettings.rank, help="taste vector length")
    parser.add_argument("--iterations", type=int, default=TasteSettings.iterations, help="factorisation sweeps")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the exports")
    parser.add_argument("--notifications", type=lambda text: [int(part) for part in text.split(",")],
                        help="ids for targeting-chosen, separated by commas (default: the five most clicked)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortcast-{args.job}").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        folder = os.path.join(args.out_dir, "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    taste = TasteSettings(rank=args.rank, iterations=args.iterations)
    clusters = ClusterSettings(k=args.k)
    result = JOBS[args.job](spark, args, taste, clusters)
    result.show(truncate=False)
    return result


if __name__ == "__main__":
    main()
