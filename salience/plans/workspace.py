"""Where jobs put the files they write.

Output and intermediate tables go under the shared folder that the cluster
names in ``spark.checkpoint.dir``. If it names none, a folder inside the
session's warehouse is used, which all machines share as well; a machine-local
temporary folder never is. Every run takes a fresh, uniquely named subfolder,
so nothing is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and job output, which all machines can read."""
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder from then on."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
