"""Session helpers: a local session for development and shared work folders.

Jobs that must cut lineage or keep streaming progress write under the folder
the cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a ``local[...]`` session may fall back to a fresh
folder under the machine's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "vetting") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume: UTC, AQE on, no UI.

    Its catalog warehouse and the embedded database's log go to a fresh
    temporary folder, not the working directory.
    """
    scratch = tempfile.mkdtemp(prefix="vetting-local-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.stream.error.file={scratch}/derby.log")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making Spark use it for ``checkpoint()``.

    The folder comes from ``spark.checkpoint.dir``.  When that is unset, a local
    session gets a fresh temporary folder; any other master raises, because a
    machine-local folder is not visible to the executors of a cluster.
    """
    sc = _context(spark)
    if sc is None:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set on this remote session")
        return configured
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS or "
            "object-store folder) so checkpoints and streaming progress survive executor loss"
        )
    # spark.checkpoint.dir is fixed when the context starts; only the context's folder can be set now.
    folder = tempfile.mkdtemp(prefix="vetting-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, under the shared checkpoint folder.

    The folder itself is not created; Spark writers and streaming queries create it.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def write_stored(path: str, *parts) -> None:
    """Write the rows of all ``parts`` as one Parquet table, one part after the other, and free the disk that each one's shuffles took.

    Spark otherwise keeps shuffle files until the driver next collects garbage,
    so a job of many steps would hold those of all steps at once.
    """
    conf = parts[0].sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, None)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        for df in parts:
            df.write.mode("error" if df is parts[0] else "append").parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(df, name: str):
    """``df`` written as Parquet under the checkpoint folder and read back.

    For loops that go on from their own result: unlike a checkpoint, a table on
    disk has a known size and carries nothing over that slows planning down.
    """
    path = work_dir(df.sparkSession, name)
    write_stored(path, df)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """``df`` computed once and saved under the checkpoint folder, with its lineage cut.

    Used where a result is read several times or must not change if a task is
    re-run (sampled range bounds, forest scores).  Never ``localCheckpoint``:
    executor-local blocks are lost with the executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
