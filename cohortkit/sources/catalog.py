"""Catalog tables: namespaces, replaced tables, appends and materialised results.

A table is replaced by writing its new rows into a fresh, versioned folder and then pointing the
catalog entry at that folder. Readers switch to the new rows in one catalog operation; the previous
version's files are left in place (nothing is deleted by these helpers), so a failed load never
leaves a half-written table and earlier versions remain available to a retention job.

Tables created here are external (unmanaged): dropping the catalog entry never deletes data.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` if it is missing, at ``location`` when given.

    Without one it lies in the session's warehouse. On a cluster either must be storage that all nodes share; a plain
    path may well be, since shared disks are mounted as folders.
    """
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _split(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"qualify table names with their namespace: {name!r}")
    ns, table = name.split(".", 1)
    return ns, table


def table_home(spark: SparkSession, name: str) -> str:
    """Folder under which the versions of table ``name`` are written: ``<namespace location>/<table>``."""
    ns, table = _split(name)
    location = spark.catalog.getDatabase(ns).locationUri
    return f"{location.rstrip('/')}/{table}"


def new_version_folder(spark: SparkSession, name: str) -> str:
    return f"{table_home(spark, name)}/v{time.time_ns()}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Table ``name`` holds exactly the rows of ``df`` afterwards; returns the new version's folder."""
    folder = write_version(df, name, fmt=fmt, options=options)
    point_table(df.sparkSession, name, folder, df.schema, fmt, options)
    return folder


def write_version(df: DataFrame, name: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` into a fresh version folder of table ``name`` without pointing the table at it;
    returns the folder. Used when several tables are cut from one written result."""
    folder = new_version_folder(df.sparkSession, name)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def point_table(spark: SparkSession, name: str, folder: str, schema: StructType | str,
                fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Point external table ``name`` at the files in ``folder``, read with ``schema``.

    A table with the same columns, format and options only gets the new location, in one step, so readers always
    find it. Any other is dropped first, if it is external (or a view), which removes the catalog entry and
    never the data; a managed table is refused.
    """
    ns, table = _split(name)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if spark.catalog.tableExists(f"{ns}.{table}"):
        kind = spark.catalog.getTable(name).tableType
        if kind == "EXTERNAL" and _stored_alike(spark, name, struct, fmt, options or {}):
            spark.sql(f"ALTER TABLE `{ns}`.`{table}` SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise RuntimeError(f"{name} is a {kind} table; only external tables are re-pointed")
        spark.sql(f"DROP TABLE `{ns}`.`{table}`")
    spark.catalog.createTable(name, path=folder, source=fmt, schema=struct, **(options or {}))
    return spark.table(name)


def _stored_alike(spark: SparkSession, name: str, schema: StructType, fmt: str, options: dict) -> bool:
    """Whether table ``name`` has these columns and reads unpartitioned files of this format with these options."""
    ns, table = _split(name)
    known = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED `{ns}`.`{table}` AS JSON").first()[0])
    stored = {k: v for k, v in known.get("storage_properties", {}).items() if k != "path"}
    columns = [[(f.name, f.dataType) for f in s.fields] for s in (spark.table(name).schema, schema)]
    return (columns[0] == columns[1] and known["provider"].lower() == fmt.lower() and not known.get("partition_columns")
            and stored == {k: str(v) for k, v in options.items()})


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows, cast by name to the table's column types (so text values are coerced)."""
    target = df.sparkSession.table(name).schema
    cast = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    cast.write.mode("append").insertInto(name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Save a result as a table for later queries and return it read back from the table."""
    replace_table(df, name)
    return df.sparkSession.table(name)
