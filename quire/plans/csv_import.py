"""Bulk import of CSV exports into an empty shop.

The records of all tables arrive as text in one table. They are dealt to their
tables once, read with Spark's CSV parser, and typed strictly: a value either
is one of its column's type or makes its record unreadable. Unreadable records
are kept with their text and the reason; the others go through the same rules
as any other load.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans.loading import BUILD_STORE_DATABASE_SQL, load_counts, load_tables
from quire.sources.schema import SPECS, TABLE_NAMES
from quire.sources.tables import write_table

RECORDS_DDL = "record_id bigint, file string, record string"

#: Text of a value by type, without the spaces around it.
PATTERNS = {
    "int": r"^[+-]?[0-9]+$",
    "decimal": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$",
    "date": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}
# What the parser gives for a field written as "", so that it differs from an empty field.
_EMPTY_TEXT = "\x01\x02"
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": _EMPTY_TEXT,
    "multiLine": "true",
    "columnNameOfCorruptRecord": "_malformed",
}


def pattern_of(kind: str) -> str:
    """The pattern of a column type's text."""
    return next(pattern for name, pattern in PATTERNS.items() if name in kind)


def typed_value(field: Column, kind: str) -> Column:
    """A text field as a value of type ``kind``; null if it isn't one. Text stays as written."""
    if kind == "string":
        return field
    text = F.trim(field)
    value = text.try_cast(kind)
    if kind.startswith("decimal"):
        # digits that the type has no room for make another number
        value = F.when(value == text.try_cast("decimal(38,10)"), value)
    return F.when(text.rlike(pattern_of(kind)), value)


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """CSV ``records`` (``record_id``, ``record``) of ``table`` with its typed columns.

    An empty field is null and ``""`` is empty text. ``reason`` is null for a
    readable record; else it is ``fields`` for a wrong number of them, or
    ``value``, and ``reason_column`` names the first column whose field is no
    value of its type. A null or empty record has no fields.
    """
    spec = SPECS[table]
    text_schema = ", ".join(f"{column} string" for column in [*spec.columns, "_malformed"])
    parsed = records.withColumn("fields", F.from_csv("record", text_schema, _CSV_OPTIONS))
    fields = {c: F.col(f"fields.{c}") for c in spec.columns}
    texts = {c: F.when(field == _EMPTY_TEXT, "").otherwise(field) for c, field in fields.items()}
    values = {c: typed_value(texts[c], kind) for c, kind in spec.fields}
    wrong = F.coalesce(*[F.when(texts[c].isNotNull() & values[c].isNull(), F.lit(c)) for c in spec.columns])
    miscounted = F.coalesce(F.length("record") == 0, F.lit(True)) | F.col("fields._malformed").isNotNull()
    return parsed.select(
        "record_id",
        "record",
        *[value.alias(c) for c, value in values.items()],
        F.when(miscounted, "fields").when(wrong.isNotNull(), "value").alias("reason"),
        F.when(~miscounted, wrong).alias("reason_column"),
    )


def import_csv_exports(spark: SparkSession, records: DataFrame, output: str) -> DataFrame:
    """Import ``records`` (``record_id``, ``file``, ``record``) into validated tables under ``output``.

    ``file`` names a record's table; others are ignored. Writes the accepted
    rows of each table, rows that break a load rule to ``quarantine``, and
    unreadable records to ``unreadable``, replacing earlier output. Returns
    per table the records read, unreadable, accepted and rejected.
    """
    named = records.filter(F.col("file").isin(list(TABLE_NAMES)))
    dealt = write_table(named.select("record_id", "record", "file"), f"{output}/records", partition_by=["file"])

    def read(name: str) -> DataFrame:
        parsed = parse_records(dealt.filter(F.col("file") == name), name)
        parsed = parsed.withColumn("readable", F.col("reason").isNull())
        return write_table(parsed, f"{output}/parsed/{name}", partition_by=["readable"])

    with ThreadPoolExecutor(max_workers=4) as pool:
        parsed = dict(zip(TABLE_NAMES, pool.map(read, TABLE_NAMES), strict=True))
    raw = {name: rows.filter("readable").select(*SPECS[name].columns) for name, rows in parsed.items()}
    unreadable = None
    for name, rows in parsed.items():
        failed = rows.filter("not readable").select(
            F.lit(name).alias("table_name"), "record_id", "record", "reason", "reason_column"
        )
        unreadable = failed if unreadable is None else unreadable.unionByName(failed)
    unreadable = write_table(unreadable, f"{output}/unreadable")
    loaded = load_counts(load_tables(raw, output))
    failures = unreadable.groupBy("table_name").agg(F.count("*").alias("failures"))
    failed = F.coalesce("failures", F.lit(0)).cast("long")
    return loaded.join(failures, "table_name", "left").select(
        "table_name",
        (F.col("rows_read") + failed).alias("rows_read"),
        failed.alias("rows_unreadable"),
        "rows_accepted",
        "rows_rejected",
    )


# ---------------------------------------------------------------- DuckDB statement


def _sql_value(place: int, kind: str) -> str:
    if kind == "string":
        return f"f[{place}]"
    text = f"trim(f[{place}], ' ')"
    kind = {"timestamp_ntz": "timestamp"}.get(kind, kind)
    return f"CASE WHEN regexp_matches({text}, '{pattern_of(kind)}') THEN TRY_CAST({text} AS {kind}) END"


def _sql_parsed(name: str) -> str:
    """CTEs of the typed records of a table, and of the readable ones under the table's name."""
    fields = SPECS[name].fields
    values = ", ".join(f"{_sql_value(i, kind)} AS {c}" for i, (c, kind) in enumerate(fields, 1))
    wrong = " OR ".join(f"(f[{i}] IS NOT NULL AND {c} IS NULL)" for i, (c, _) in enumerate(fields, 1))
    return (
        f"{name}_parsed AS (SELECT *, len(f) <> {len(fields)} OR {wrong} AS failed "
        f"FROM (SELECT f, {values} FROM fields WHERE file = '{name}')),\n"
        f"{name} AS (SELECT {', '.join(SPECS[name].columns)} FROM {name}_parsed WHERE NOT failed)"
    )


def _sql_import() -> str:
    failures = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS failures FROM {name}_parsed WHERE failed" for name in TABLE_NAMES
    )
    parsed = ",\n".join(_sql_parsed(name) for name in TABLE_NAMES)
    return rf"""
WITH fields AS (
    SELECT file, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
    ) AS f
    FROM csv_records
),
{parsed}
SELECT table_name, rows_read + failures AS rows_read, failures AS rows_unreadable, rows_accepted, rows_rejected
FROM ({BUILD_STORE_DATABASE_SQL}) JOIN ({failures}) USING (table_name)
"""


IMPORT_CSV_EXPORTS_SQL = _sql_import()
