"""Session settings and the storage locations that jobs and streams write to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "pulseboard.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    The logs carry zone-less timestamps; streaming watermarks need zoned ones, and the round trip between the
    two is the identity only in a zone without offsets or daylight saving.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name one. A local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    made = tempfile.mkdtemp(prefix="pulseboard-checkpoint-")
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir() or made


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``pulseboard.output.dir``, else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/pulseboard-output"


def source_tag(path: str) -> str:
    """A short stable tag for an input location, so outputs of different inputs never collide."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
