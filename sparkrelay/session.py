"""Session settings and the shared work folder.

All relay times are UTC.  Jobs call :func:`use_utc` so that dates, windows
and formatted times do not depend on the machine's zone.

Jobs that must write intermediate tables or archive objects put them under
the folder that the cluster names in ``spark.checkpoint.dir`` (a shared,
durable location).  :func:`new_work_dir` makes a fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "sparkrelay",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the relay jobs expect (UTC, AQE, no UI)."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; relay times are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON objects with repeated keys are valid; the last value wins.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a scratch folder of its
    own; on a cluster the setting is required, since work tables must survive
    the loss of any one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; relay jobs keep their work tables, "
                "archives and stream checkpoints under that shared folder")
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def prepare(spark: SparkSession) -> None:
    """What every job needs from its session: UTC, the code on executors, a checkpoint folder."""
    from .deploy import ship_package
    use_utc(spark)
    ship_package(spark)
    checkpoint_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
