"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, dynamic partition overwrite for
# idempotent reruns, and adaptive execution for skewed and small joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "aerosift",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, conf[key])
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a machine-local
    folder: on a cluster that would lose data with the executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "No shared work folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of ``job``."""
    ensure_checkpoint_dir(spark)
    return f"{work_dir(spark)}/aerosift/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/rdd")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back.

    Like ``checkpoint()`` this cuts the lineage at shared storage, but the plan
    built on it knows the real size.  A checkpointed plan keeps its estimated
    size, and estimates multiply at every join: a loop that joins its own result
    soon spends all its time on numbers with millions of digits.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """The intermediate tables of one job run, each deleted once nothing reads it any more.

    ``store`` writes a table to the shared work folder and reads it back, as
    ``stored`` does.  ``drop`` deletes tables that this object stored, and
    ``keep_only`` all but those that the job's result still reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        self._delete(lambda table: any(table is t for t in tables))

    def keep_only(self, *tables: DataFrame) -> None:
        self._delete(lambda table: not any(table is t for t in tables))

    def _delete(self, unwanted) -> None:
        kept = []
        for table, path in self._tables:
            if unwanted(table):
                hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            else:
                kept.append((table, path))
        self._tables = kept
