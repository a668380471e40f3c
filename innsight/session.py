"""Session settings and shared storage locations.

Jobs never pick machine-local scratch space: tables go under the session's
warehouse folder (``spark.sql.warehouse.dir``, shared storage on a cluster) or
an explicit output folder, and stream progress and lineage cuts go under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "innsight.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "innsight") -> SparkSession:
    """A session with adaptive execution and the UI off, for scheduled jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``innsight.output.dir`` or the warehouse."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "innsight")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    folder = os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def dataset_tag(folder: str) -> str:
    """Short stable tag of an input folder, to keep outputs of datasets apart."""
    return hashlib.sha1((folder if "://" in folder else os.path.abspath(folder)).encode("utf-8")).hexdigest()[:12]
