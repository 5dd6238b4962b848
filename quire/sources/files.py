"""Bulk files of a table: Parquet exports, or CSV text typed on the way in.

A CSV file carries text only, so every column is read as a string and
converted with ``try_cast`` to the table's declared type; values that do not
convert are reported as violations rather than failing the job, and the rest
of the load proceeds (see :mod:`quire.plans.loading`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators.rows import typed_rows
from quire.sources.schema import RAW_DDL, SPECS, TableSpec


def read_export(
    spark: SparkSession,
    path: str,
    table: str | TableSpec,
    format: str = "parquet",
    header: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Read a bulk file of ``table``; ``(typed rows, unparsable values)``.

    Parquet is read with the declared schema (nothing to convert). CSV is read
    as text with the declared column names and converted per column.
    """
    spec = SPECS[table] if isinstance(table, str) else table
    if format == "parquet":
        rows = spark.read.schema(RAW_DDL[spec.name]).parquet(path)
        return rows, spark.createDataFrame(
            [], "table_name string, rule string, row_key string, column_name string"
        )
    if format != "csv":
        raise ValueError("format must be 'parquet' or 'csv'")
    text_schema = ", ".join(f"{c} string" for c in spec.columns)
    rows = (
        spark.read.schema(text_schema)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return typed_rows(spec, rows)
