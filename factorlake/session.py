"""Session helpers: building a session and locating shared folders.

Jobs never invent storage locations.  Lineage is cut under the folder the
cluster names in ``spark.checkpoint.dir``; written tables go under
``spark.factorlake.output.dir`` when set, else under the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.factorlake.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "factorlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    Raises when the cluster names none: a machine-local fallback would not
    survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before cutting lineage")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    path = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing already there is touched."""
    root = (base or output_root(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"
