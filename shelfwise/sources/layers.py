"""Warehouse layers: staging (source shape), working and target (warehouse shape).

Every layer is a database of typed Parquet tables in the session's catalog, stored in
a folder of its own.  Creating them again keeps what they hold, also in a new session
whose catalog doesn't know them yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.model import AGGREGATE_SCHEMA, DIMENSIONS, FACT_SCHEMA
from shelfwise.operators import calendars
from shelfwise.plans.exports import SOURCE_TABLES, source_schema
from shelfwise.session import empty_frame, path_exists


def layer_tables() -> dict[str, dict[str, T.StructType]]:
    """Every table of every layer with its schema."""
    staging = {t: source_schema(t) for t in SOURCE_TABLES}
    warehouse = {d.name: d.schema() for d in DIMENSIONS}
    warehouse["sales"] = FACT_SCHEMA
    warehouse.update(calendars.calendar_schemas())
    working = dict(warehouse)
    working["monthly_sales"] = AGGREGATE_SCHEMA
    return {"staging": staging, "working": working, "target": dict(warehouse)}


def layer_table(warehouse: str, layer: str, table: str) -> str:
    """The catalog name of a table of one layer."""
    return f"`{warehouse}_{layer}`.`{table}`"


def create_layers(spark: SparkSession, root: str, warehouse: str) -> dict[str, list[str]]:
    """Create the databases ``<warehouse>_<layer>`` and their tables, stored under ``root``.

    Returns, for each layer, the tables that did not exist before.
    """
    created: dict[str, list[str]] = {}
    for layer, tables in layer_tables().items():
        folder = f"{root.rstrip('/')}/{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{warehouse}_{layer}` LOCATION '{folder}'")
        created[layer] = []
        for table, schema in tables.items():
            path, name = f"{folder}/{table}", layer_table(warehouse, layer, table)
            if not path_exists(spark, f"{path}/_SUCCESS"):
                empty_frame(spark, schema).write.mode("overwrite").parquet(path)
                created[layer].append(table)
            if not spark.catalog.tableExists(name):
                spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return created


def fill_calendars(spark: SparkSession, warehouse: str, sales: DataFrame, as_of) -> None:
    """Fill the five calendar tables of the working and the target layer for the years of ``sales``."""
    period = sales.agg(F.min("transaction_time"), F.max("transaction_time")).first()
    bounds = spark.createDataFrame([(end,) for end in period], "transaction_time timestamp_ntz")
    tables = {
        "year": calendars.calendar_year(bounds, as_of), "half_year": calendars.calendar_half_year(bounds, as_of),
        "quarter": calendars.calendar_quarter(bounds, as_of), "month": calendars.calendar_month(bounds),
        "day": calendars.calendar_day(bounds),
    }
    for name, rows in tables.items():
        for layer in ("working", "target"):
            rows.coalesce(1).write.insertInto(layer_table(warehouse, layer, name), overwrite=True)
