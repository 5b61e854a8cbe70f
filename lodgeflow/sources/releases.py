"""Tables that are replaced as a whole: readers see one release or the next, never a mix.

Each release is written to a folder of its own. A small table beside them
lists the finished ones, and a row there is what publishes a release. A write
that fails half-way therefore leaves readers on the last release, and earlier
releases stay readable. One job at a time may publish a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import join_path
from lodgeflow.sources import sinks

_PUBLISHED = "version long, folder string"


def _published(spark: SparkSession, path: str) -> DataFrame | None:
    at = join_path(path, "published")
    return spark.read.schema(_PUBLISHED).parquet(at) if sinks.table_exists(spark, at) else None


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the latest release of the table at ``path``; None before the first."""
    listed = _published(spark, path)
    return None if listed is None else listed.agg(F.max("version")).first()[0]


def publish(df: DataFrame, path: str, partition_col: str | None = None) -> int:
    """Write ``df`` as the next release of the table at ``path`` and return its number, counted from 1."""
    spark = df.sparkSession
    version = (latest_version(spark, path) or 0) + 1
    folder = f"release-{version}-{uuid.uuid4().hex}"
    writer = (sinks.by_partition(df, partition_col) if partition_col else df).write
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(join_path(path, folder))
    spark.createDataFrame([(version, folder)], _PUBLISHED).coalesce(1).write.mode("append").parquet(join_path(path, "published"))
    return version


def read_release(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest release of the table at ``path``, or the one numbered ``version``."""
    listed = _published(spark, path)
    wanted = None if listed is None else listed.where(F.lit(True) if version is None else F.col("version") == version).orderBy(F.desc("version")).first()
    if wanted is None:
        raise LookupError(f"{path} has no release" + ("" if version is None else f" {version}"))
    return spark.read.parquet(join_path(path, wanted.folder))
