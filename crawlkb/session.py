"""Session helpers: a local session for development and the shared work folder.

Jobs that save stage tables, checkpoint iterative plans or keep streaming state
need a folder that every executor can reach. On a cluster that folder is the one
named by ``spark.checkpoint.dir``; only a local session without that setting
gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "crawlkb") -> SparkSession:
    """Build or reuse a local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and stage tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a private folder under the system temp folder;
    anything else must configure the setting.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="crawlkb-")
        sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[key], "checkpoints"))
    return _LOCAL_DIRS[key]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A per-job folder under the shared folder, keyed by the job's inputs.

    The same inputs give the same folder, so a rerun replaces its own output and a
    restarted stream finds its checkpoint.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/jobs/{job}-{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, so no other run replaces tables that are still read."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:16]}"


def save_stage(df: DataFrame, job: str, reader: SparkSession | None = None) -> DataFrame:
    """Save a stage table in a folder of its own and read it back, in the session ``reader`` if given.

    What reads the table starts from the saved rows, also after an executor is
    lost, and no later run replaces it. Remove ``runs`` in the shared folder when no
    result is in use.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with pandas UDFs pickle their functions by reference, so executors need
    the package. It is zipped beside the driver program and served to executors
    with ``addPyFile``, whatever file system the checkpoint folder is on.
    """
    import crawlkb

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(crawlkb.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="crawlkb-zip-"), "crawlkb.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            for name in sorted(f for f in files if f.endswith(".py")):
                path = os.path.join(folder, name)
                archive.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
