"""Readers for the stored tables of a deployment folder.

A deployment folder holds one Parquet dataset per table, named ``<table>.parquet``.
Missing tables read as empty DataFrames of the declared schema, so a first run
needs no setup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerosift import schemas

DECLARED = {
    "places": schemas.PLACES,
    "watched_sensors": schemas.WATCHED_SENSORS,
    "poll_responses": schemas.POLL_RESPONSES,
    "sensor_documents": schemas.SENSOR_DOCUMENTS,
    "raw_readings": schemas.RAW_READINGS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset, or an empty DataFrame of ``schema`` if it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path) if _has_files(spark, path) else empty(spark, schema)
    return empty(spark, schema)


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def finished_versions(spark: SparkSession, path: str, last: str = "") -> list[int]:
    """The numbers of the ``version=N`` folders of ``path`` whose write has finished.

    A version of several tables has finished with its ``last`` one.
    """
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return [int(n.removeprefix("version=")) for n in names
            if n.startswith("version=") and path_exists(spark, f"{path}/{n}/{last}/_SUCCESS")]


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
