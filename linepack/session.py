"""Session helpers: building a session for command-line runs and choosing where
jobs write their outputs and checkpoints.

Output and checkpoint folders come from the session, so that on a cluster they
land in shared storage chosen by the operator of the cluster:

* ``spark.linepack.output.dir`` names the root for job outputs; when unset, the
  session's ``spark.sql.warehouse.dir`` is used.
* ``spark.checkpoint.dir`` names the checkpoint root; jobs set their own only
  when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.linepack.output.dir"


def build_session(master: str | None = None, app_name: str = "linepack",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions,
    split skewed join partitions and switch to broadcast joins at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one only where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        configured = output_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the session's checkpoint folder and read back.

    This cuts the lineage, survives lost executors and gives the planner a
    measured size, by which it decides whether a join may broadcast the table.
    The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write when the caller names no folder."""
    root = _conf(spark, OUTPUT_DIR_KEY) or _conf(spark, "spark.sql.warehouse.dir")
    if not root:
        raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.sql.warehouse.dir")
    return root.rstrip("/") + ("/linepack" if not _conf(spark, OUTPUT_DIR_KEY) else "")


def job_output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for ``job`` run over ``data_dir``.

    Reruns over the same input land in the same folder, so they replace the
    earlier (possibly partial) output instead of adding to it.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
