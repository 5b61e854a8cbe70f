"""Readers for the raw batch tables, always with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.schemas import RAW_TABLES
from lodgeflow.session import join_path, use_utc


def read_raw(
    spark: SparkSession,
    table: str,
    location: str,
    format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Scan one raw table at ``location`` with its declared schema.

    ``location`` is a folder of tables (``<location>/<table>.parquet``) or the
    table path itself. Parquet, CSV and JSON take the schema directly; JDBC
    reads ``table`` from the database named in ``options`` and casts to the
    schema. A missing ``loaded_at`` column is filled with the load time; any
    other missing column is an error.
    """
    use_utc(spark)
    schema = RAW_TABLES[table]
    options = dict(options or {})
    if format == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=options.pop("dbtable", table), **options).load()
    else:
        path = location
        if format == "parquet" and not location.rstrip("/").endswith(".parquet"):
            path = join_path(location, f"{table}.parquet")
        reader = spark.read.format(format).options(**options)
        if format in ("csv", "json"):
            reader = reader.schema(schema)
        df = reader.load(path)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "loaded_at":
            cols.append(F.current_timestamp().alias("loaded_at"))
        else:
            raise ValueError(f"table {table} at {location} has no column {field.name}")
    return df.select(cols)


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the Parquet tables in a folder, in order; works on any storage that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found]
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet"))
