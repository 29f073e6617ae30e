"""Session settings the jobs are designed for, applied by the command-line entry
points where the submitting user has not set them.

* Adaptive execution re-plans joins and shuffle partition counts from runtime
  sizes and splits skewed partitions (a day, file or cell holding a large share).
* Scans split files into ~128 MiB partitions; shuffles aim at ~128 MiB per
  partition after coalescing, so partitions fit executor memory at any scale.
* Times are handled as UTC text on input and output; the session zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def session(app_name: str) -> SparkSession:
    """getOrCreate a session, filling in each recommended setting the builder's
    environment (spark-submit --conf, spark-defaults) leaves unset."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        # spark.ui.* is fixed when the context starts; SQL settings can be set now.
        if key.startswith("spark.ui.") or submitted.contains(key):
            continue
        spark.conf.set(key, value)
    return spark
