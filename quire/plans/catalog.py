"""Making the shop queryable from Spark SQL, and publishing the reports.

``register_store_views`` registers the ten tables and the eighteen reports as
temporary views, replacing earlier definitions, so analysts can query them by
name with ``spark.sql``. The report views are lazy plans: Catalyst inlines
them into each query that uses them. ``publish_store_reports`` writes every
report to its own folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import AsOf
from quire.plans import reports
from quire.sources.schema import TABLE_NAMES


def register_store_views(spark: SparkSession, t: Mapping[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    """Register one view per table and per report; return ``view_name, kind`` of each.

    Registering again replaces the definitions. The listing is read back from
    the session catalog.
    """
    for name in TABLE_NAMES:
        t[name].createOrReplaceTempView(name)
    for name in reports.REPORTS:
        reports.build_report(name, t, as_of).createOrReplaceTempView(name)
    report_names = list(reports.REPORTS)
    listed = spark.sql("SHOW VIEWS").filter(F.col("isTemporary"))
    return listed.filter(F.col("viewName").isin(list(TABLE_NAMES) + report_names)).select(
        F.col("viewName").alias("view_name"),
        F.when(F.col("viewName").isin(list(TABLE_NAMES)), F.lit("table"))
        .otherwise(F.lit("report"))
        .alias("kind"),
    )


REGISTER_STORE_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{n}', 'table')" for n in TABLE_NAMES] + [f"('{n}', 'report')" for n in reports.REPORTS]
) + ") AS v(view_name, kind)"


def publish_store_reports(
    spark: SparkSession,
    t: Mapping[str, DataFrame],
    output: str,
    as_of: AsOf = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write each report to ``<output>/<report>``, replacing earlier output.

    Reports are independent, so up to ``parallelism`` of them are written at a
    time (their jobs share the cluster). Returns ``report_name, row_count``,
    counted from the written files.
    """

    def publish(name: str) -> DataFrame:
        path = f"{output}/{name}"
        report = reports.build_report(name, t, as_of)
        report.write.mode("overwrite").parquet(path)
        written = spark.read.schema(report.schema).parquet(path)
        return written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(publish, list(reports.REPORTS)))
    return reduce(lambda a, b: a.unionByName(b), counts)


def publish_store_reports_sql(as_of: str) -> str:
    """DuckDB statement of the published row counts at ``as_of``."""
    parts = []
    for name in reports.REPORTS:
        sql = getattr(reports, f"{name.upper()}_SQL")
        sql = Template(sql).substitute(as_of=as_of) if "$as_of" in sql else sql
        parts.append(f"SELECT '{name}' AS report_name, COUNT(*) AS row_count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


# $as_of: the reference time of the time-relative reports.
PUBLISH_STORE_REPORTS_SQL = publish_store_reports_sql("$as_of")
