"""Register tables and views in Spark's catalog, making them visible to every session of the application."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace if it doesn't exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or update ``name`` as an external Parquet table at ``path``. Data files are not modified."""
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    if (
        _get_table_type(spark, name) == "EXTERNAL"
        and _get_catalog_columns(spark, name) == columns
    ):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        unregister(spark, name)
        spark.catalog.createTable(name, path, "parquet", schema)
    spark.catalog.refreshTable(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register ``query`` as the persistent view ``name``, replacing any existing view or external table."""
    if _get_table_type(spark, name) != "VIEW":
        unregister(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists. Raise for a managed table, since dropping it would delete its data."""
    table_type = _get_table_type(spark, name)
    if table_type == "MANAGED":
        raise FileExistsError(
            f"not replacing {name}: it is a managed table, so dropping it would delete its data"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def list_relation_types(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Map each persistent relation in a namespace to its type: ``table`` or ``view``."""
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {namespace}").collect()
        if not row.isTemporary
    }
    names = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()
        if not row.isTemporary
    ]
    return {name: "view" if name in views else "table" for name in names}


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _get_catalog_columns(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """Return column names and types from the catalog, which works even if the data files no longer exist."""
    return [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
    ]
