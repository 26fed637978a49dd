"""Session settings the jobs are designed for.

* Adaptive execution on, with skew-join splitting: a reducer partition that
  holds a very frequent word or a very large group is split into several
  tasks at run time.
* Broadcast joins decided only from measured sizes: the static threshold,
  which trusts estimates derived from compressed file sizes, is off, and
  adaptive execution broadcasts a join side once its shuffle output has
  been measured below the adaptive threshold. A table that grows with the
  data is therefore never broadcast on a guess.
* A top N is taken in memory up to 100,000 rows and sorted on disk beyond, and a
  top N per group is always cut down before the shuffle, whatever its N.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.execution.topKSortFallbackThreshold": "100000",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2147483647",
    "spark.sql.session.timeZone": "UTC",
}


# Settings fixed when the SparkContext starts: checkpoint files that no
# DataFrame references any more are removed by Spark's cleaner.
CONTEXT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended SQL settings on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def with_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **CONTEXT_CONF}.items():
        builder = builder.config(key, value)
    return builder
