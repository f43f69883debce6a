"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor (HDFS, S3, a shared mount). Nothing here picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "plover", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE is on so shuffle partition counts and join strategies adapt to the
    data at run time, and timestamps are rendered in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: writing job output to a folder only
    one machine can see would break as soon as a task ran elsewhere.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder path for one run of ``job``.

    The folder is not created here; writers create it, and writers refuse an
    existing path, so two runs can never mix their files.
    """
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Jobs that run Python inside tasks (pandas functions) need the package on
    every executor. When it is not installed there, a zip of it is added to
    the application's files once per application.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="plover-pkg-"), "plover.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def materialize(df, job: str):
    """Write ``df`` to a fresh folder under the shared scratch space and read
    it back: cuts the lineage in one pass (a lost executor then costs only
    what came after this point)."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
