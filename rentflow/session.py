"""Session settings and the shared work folder.

Every job pins the SQL session time zone to UTC: calendar days and months of
payments and rentals are UTC days and months.

Jobs that must persist intermediate or final tables write them below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), one fresh
sub-folder per run, so a lost executor never takes a job's state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        # The context appends its own random sub-folder; its parent is shared.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that persist tables need a "
        "shared folder that every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: point the context at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/rentflow/{job}/{uuid.uuid4().hex}"
