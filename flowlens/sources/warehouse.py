"""Warehouse tables: the typed flow table, the attack summary and replaced tables.

Tables live in the Spark catalog as Parquet tables at an explicit location (so a
later session can re-create them over the same files). JDBC writers are offered
for an external database; they follow the same replace-not-append rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowlens.schemas import ATTACK_SUMMARY_SCHEMA, WAREHOUSE_FLOW_SCHEMA


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create the typed Parquet table if it is missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def insert_overwrite(df: DataFrame, name: str, schema: T.StructType) -> int:
    """Replace the table's rows with ``df`` (columns matched by name and cast).

    Returns the number of rows the table holds afterwards, counted from the
    written files.
    """
    spark = df.sparkSession
    cols = [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
    view = f"_flowlens_load_{abs(hash(name))}"
    df.selectExpr(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


def refresh_flow_table(df: DataFrame, name: str, location: str) -> int:
    """Create the warehouse flow table if missing, replace its rows, return the count.

    Running it twice leaves the same rows, never twice as many. ``df`` must be
    materialised (read from storage) so that the surrogate ids it carries do not
    change between the write and later reads.
    """
    create_table(df.sparkSession, name, WAREHOUSE_FLOW_SCHEMA, location)
    return insert_overwrite(df, name, WAREHOUSE_FLOW_SCHEMA)


def refresh_summary_table(df: DataFrame, name: str, location: str) -> int:
    """Create the attack summary table if missing and replace its rows."""
    create_table(df.sparkSession, name, ATTACK_SUMMARY_SCHEMA, location)
    return insert_overwrite(df, name, ATTACK_SUMMARY_SCHEMA)


def replace_table(df: DataFrame, name: str, location: str) -> None:
    """Drop and re-create a table with the frame's own schema."""
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               truncate: bool = True, batch_size: int = 1000, max_writers: int = 8) -> None:
    """Replace a database table's rows over JDBC.

    With ``truncate`` the table keeps its definition and only loses its rows;
    writers are capped at ``max_writers`` connections, inserting ``batch_size``
    rows per round trip.
    """
    props = {"truncate": str(truncate).lower(), "batchsize": str(batch_size), **(properties or {})}
    df.repartition(max_writers).write.jdbc(url, table, mode="overwrite", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
