"""Where jobs keep the tables and staged batches they write.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Each run takes a fresh sub-folder, so a job
never touches files another run made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tillroll-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and return the table read back.

    This cuts the lineage in one pass over ``df`` (an unpersisted ``checkpoint()`` would
    compute it twice), and the stored table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Session settings the jobs are designed for.  Adaptive execution re-plans at run time:
# it coalesces small shuffle partitions, splits skewed join partitions (guest checkouts and
# a few very large accounts hold big shares of the lines), splits hot months when writing,
# and turns joins into broadcasts only when a side's measured size is under the threshold.
# Size the initial shuffle partitions at about shuffle bytes / 128 MB for the largest
# stage; adaptive execution coalesces from there.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
