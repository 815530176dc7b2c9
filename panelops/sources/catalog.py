"""Column catalogs of the Parquet tables in a folder.

Listing columns reads only file footers (metadata), like Spark's own schema discovery; the
result is one row per column, a size set by the schemas and not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelops.sources.tables import read_table

CATALOG_SCHEMA = "database string, table_name string, column_name string, data_type string, ordinal int"


def column_catalog(spark: SparkSession, root: str, tables: list[str], database: str) -> tuple[DataFrame, list[str]]:
    """``(catalog, failed)``: one row per column of each readable table, in schema order,
    and the names of the tables that could not be listed."""
    rows, failed = [], []
    for t in tables:
        try:
            schema = read_table(spark, root, t).schema
        except Exception:  # an unlistable table is reported, not fatal
            failed.append(t)
            continue
        rows.extend((database, t, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields))
    return spark.createDataFrame(rows, CATALOG_SCHEMA), failed
