"""Spark settings the jobs are designed around, for a large cluster.

Apply them when building the session (the caller owns it), e.g.

    builder = SparkSession.builder
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)

`spark.checkpoint.dir` must name a folder shared by the whole cluster
(HDFS, S3, ...): jobs stage intermediate tables and checkpoints there.
"""

CLUSTER_SETTINGS: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed
    # ones (the hit song, a huge cohort), and turn measured-small join sides
    # into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Start wide and let adaptive execution coalesce: a 100 TB play log
    # shuffles tens of TB in the first aggregation.
    "spark.sql.shuffle.partitions": "20000",
    # Scan splits that fit comfortably in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Event and log times are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Lookup sides are broadcast only after an explicit row-count check or a
    # proven bound; this caps what adaptive execution may broadcast on its own.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Streaming state in RocksDB, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
