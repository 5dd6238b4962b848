"""Moving old orders, with their lines and payments, to an archive by year."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.plans.common import distinct_lines
from quire.sources.tables import write_table


def split_by_age(t: Mapping[str, DataFrame], as_of: str, years: int) -> dict[str, DataFrame]:
    """Rows of the three tables with ``order_year`` and ``old``: whether their order is to be archived.

    An order is old if it was placed before ``as_of`` minus ``years`` years.
    Lines and payments go with their order, whatever their own dates; those of
    unknown orders have no year and stay. Copies of a line are one line.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_ym_interval(F.lit(years))
    old = F.coalesce(F.col("order_date") < cutoff, F.lit(False))
    orders = t["book_orders"].withColumns({"order_year": F.year("order_date"), "old": old})
    dated = orders.select(F.col("id").alias("dated_id"), "order_year", "old")

    def with_order(rows: DataFrame) -> DataFrame:
        joined = rows.join(dated, F.col("order_id") == F.col("dated_id"), "left")
        return joined.drop("dated_id").withColumn("old", F.coalesce("old", F.lit(False)))

    return {
        "book_orders": orders,
        "order_lines": with_order(distinct_lines(t["order_lines"])),
        "payments": with_order(t["payments"]),
    }


def archive_orders(t: Mapping[str, DataFrame], output: str, as_of: str, years: int = 5) -> DataFrame:
    """Move old orders from the shop's tables ``t`` to the archive under ``output``.

    The remaining tables replace those in ``output/shop``. Rows are added to
    ``output/archive/<table>``, which has a folder for each order year, unless
    one with their id is there already. So a run can be repeated, also after it
    was broken off, and the next one may start from the remaining tables.
    Returns rows archived and kept per table and order year.
    """
    counts = []
    for name, rows in split_by_age(t, as_of, years).items():
        judged = write_table(rows, f"{output}/judged/{name}")
        write_table(judged.filter(~F.col("old")).select(*t[name].columns), f"{output}/shop/{name}")
        _add_to_archive(judged.filter("old").drop("old"), f"{output}/archive/{name}")
        counts.append(
            judged.groupBy(F.lit(name).alias("table_name"), "order_year").agg(
                F.count_if("old").alias("rows_archived"), F.count_if(~F.col("old")).alias("rows_kept")
            )
        )
    return reduce(DataFrame.unionByName, counts)


def _add_to_archive(moved: DataFrame, path: str) -> None:
    """Append the rows of ``moved`` whose id is not in the archive yet."""
    moved.limit(0).write.mode("append").parquet(path)  # makes the folder in the first run
    archived = moved.sparkSession.read.schema(moved.schema).parquet(path).select("id")
    moved.join(archived, "id", "left_anti").write.partitionBy("order_year").mode("append").parquet(path)


ARCHIVE_OLD_ORDERS_SQL = """
WITH dated AS (SELECT id AS order_id, year(order_date) AS order_year,
               COALESCE(order_date < TIMESTAMP '$as_of' - INTERVAL 5 YEAR, FALSE) AS old FROM book_orders),
moved AS (
    SELECT 'book_orders' AS table_name, order_year, old FROM dated
    UNION ALL
    SELECT 'order_lines', order_year, COALESCE(old, FALSE)
    FROM (SELECT DISTINCT ON (id) * FROM order_lines) LEFT JOIN dated USING (order_id)
    UNION ALL
    SELECT 'payments', order_year, COALESCE(old, FALSE) FROM payments LEFT JOIN dated USING (order_id)
)
SELECT table_name, CAST(order_year AS INT) AS order_year, COUNT(*) FILTER (old) AS rows_archived,
       COUNT(*) FILTER (NOT old) AS rows_kept
FROM moved GROUP BY ALL
"""
