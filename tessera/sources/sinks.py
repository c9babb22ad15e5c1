"""Sinks: versioned replace, keyed upsert, typed append, views and JDBC.

Plain Parquet has no transactions, so a *replace* never deletes the old data:
each run appends a new ``version=`` partition and readers take the newest one.
An *upsert* keeps its table in parts, writes only the parts that the new rows
change, and lists where each part now lies. Both are safe to rerun and never
remove a path handed in by the caller.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import checkpoint_root

VERSION_COLUMN = "version"


def _next_version() -> str:
    # Sortable as text: UTC time to the millisecond, then a random suffix.
    now = time.time()
    return time.strftime("%Y%m%d%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of a replace-on-each-run table.

    The rows go straight into the new ``version=<v>`` folder, so the write
    needs no sort by a version column and never touches older versions.
    """
    version = _next_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path}/{VERSION_COLUMN}={version}")
    return version


def part_names(spark: SparkSession, table_path: str, column: str, finished: bool = True, below: str = "") -> list[str]:
    """The values of a table's ``<column>=<value>`` folders, with or without rows; of finished writes only, unless told otherwise.

    ``below`` is the pattern of a folder inside that holds the write's mark, if there is one.
    """
    jvm = spark.sparkContext._jvm
    tail = "/".join(part for part in (below, "_SUCCESS" if finished else "") if part)
    pattern = jvm.org.apache.hadoop.fs.Path("/".join(part for part in (f"{table_path}/{column}=*", tail) if part))
    found = [str(f.getPath().toString()) for f in pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []]
    return sorted({path.rpartition(f"/{column}=")[2].partition("/")[0] for path in found})


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """The newest version whose write was finished, with or without rows; None if there is none yet."""
    return max(part_names(spark, table_path, VERSION_COLUMN), default=None)


def read_latest(spark: SparkSession, table_path: str, version: str | None = None) -> DataFrame | None:
    """The rows of the newest (or the given) version; None for a new table."""
    version = version or latest_version(spark, table_path)
    if version is None:
        return None
    return spark.read.option("basePath", table_path).parquet(f"{table_path}/{VERSION_COLUMN}={version}").drop(VERSION_COLUMN)


PART = "part"


def stored_parts(spark: SparkSession, table_path: str) -> dict[str, str]:
    """For a table kept in parts: the folder that holds each part's current rows. One entry per part."""
    listed = read_latest(spark, f"{table_path}/parts")
    return {} if listed is None else {row[PART]: row["stored"] for row in listed.collect()}


def read_parts(spark: SparkSession, table_path: str, schema: StructType, parts: dict[str, str] | None = None) -> DataFrame:
    """The current rows of a table kept in parts, or of the given ones only; no rows for a new table."""
    parts = stored_parts(spark, table_path) if parts is None else parts
    folders = [f"{table_path}/rows/{VERSION_COLUMN}={stored}/{PART}={part}" for part, stored in parts.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_parts(new_rows: DataFrame, table_path: str, keys: list[str], order: list[Column | str], part: Column) -> list[str]:
    """Merge ``new_rows`` into a keyed table; per key the greatest ``order`` wins. Returns the parts written.

    ``part`` is a number or a plain word that follows from the keys, such as a month, so
    that a key always stays in its part. Only parts with a row that is new or later than
    the stored one are written again; the files of all others stay as they are. Where
    each part lies is listed last: a merge that was stopped leaves the table as it was.
    Merges of one table follow each other.
    """
    from tessera.operators.latest import latest_per_key

    spark, schema = new_rows.sparkSession, new_rows.schema
    checkpoint_root(spark)
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    in_part = F.coalesce(part.cast("string"), F.lit("none"))
    batch = latest_per_key(new_rows, keys, order).withColumn(PART, in_part).checkpoint(eager=True)
    before = stored_parts(spark, table_path)
    met = {row[0]: before[row[0]] for row in batch.select(PART).distinct().collect() if row[0] in before}
    stored = read_parts(spark, table_path, schema, met)
    known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], rank.alias("_known"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    news = batch.withColumn("_rank", rank).join(known, same, "left").where("_known is null or _rank > _known")
    changed = sorted(row[0] for row in news.select(PART).distinct().collect())
    if changed or not before:
        old = read_parts(spark, table_path, schema, {p: met[p] for p in changed if p in met}).withColumn(PART, in_part)
        merged = latest_per_key(old.unionByName(batch.where(F.col(PART).isin(changed))), keys, order)
        version = write_version(merged.repartitionByRange(PART, *keys), f"{table_path}/rows", [PART])  # few files a part
        parts = before | dict.fromkeys(changed, version)
        write_version(spark.createDataFrame(list(parts.items()), f"{PART} string, stored string"), f"{table_path}/parts")
    return changed


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def text_length_violations(limits: dict[str, int]) -> Column:
    """True when any text column is longer than its declared VARCHAR length."""
    checks = [F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False)) for c, n in limits.items()]
    return reduce(lambda a, b: a | b, checks)


def append_typed(df: DataFrame, table_path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Append rows to a table with declared column types."""
    writer = cast_to_schema(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path)


def publish_view(spark: SparkSession, schema_name: str, view_name: str, table_path: str,
                 version: str | None = None) -> str:
    """Create the schema if missing and (re)define a view over a stored table."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}`")
    where = f" WHERE {VERSION_COLUMN} = '{version}'" if version else ""
    columns = "*" if not version else f"* EXCEPT ({VERSION_COLUMN})"
    spark.sql(
        f"CREATE OR REPLACE VIEW `{schema_name}`.`{view_name}` AS "
        f"SELECT {columns} FROM parquet.`{table_path}`{where}"
    )
    return f"{schema_name}.{view_name}"


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load a database table, split into parallel range reads when a numeric column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batch_size: int = 1000, column_types: str | None = None) -> None:
    """Write to a database table; ``mode`` is 'append' or 'overwrite'."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
