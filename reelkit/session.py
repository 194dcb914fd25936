"""Spark session and shared work-area helpers.

Jobs never change settings of a session they are handed.  When
``spark.checkpoint.dir`` is unset on a local session (tests, laptops), a fresh
scratch folder is taken for the life of that application instead.  On a cluster the setting
must name a shared folder; jobs write their durable outputs (clean tables,
fitted models, streaming checkpoints) below it.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "reelkit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with settings the jobs are tuned for.

    AQE coalesces small shuffles and splits skewed join partitions at run time;
    all date logic in the library is written against UTC instants, so the
    session time zone only affects how timestamps are displayed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get one new scratch folder per
    application; cluster sessions without it are refused, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="reelkit-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A durable, deterministic location for one job's outputs over one dataset.

    The same job over the same input always writes to the same place, so a
    rerun overwrites its own previous output instead of adding to it.
    """
    place = data_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "reelkit", tag, *parts])
