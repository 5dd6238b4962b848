"""Reading the shop's tables with their declared schemas, and writing results.

A folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Tables are read lazily: opening a folder builds no plan until a table is used,
and every read carries the declared schema so Spark never infers one and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quire.sources.schema import RAW_DDL, TABLE_NAMES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in an export folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    return spark.read.schema(RAW_DDL[name]).parquet(table_path(folder, name))


class ShopTables(Mapping[str, DataFrame]):
    """The ten shop tables of one folder, read on first use.

    Behaves as a read-only mapping from table name to DataFrame. ``replace``
    returns a copy in which some tables are given DataFrames (for example the
    validated tables of a load, or the candidate tables of a change).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in RAW_DDL:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = list(TABLE_NAMES) if self.folder is not None else []
        return iter(dict.fromkeys(names + list(self._frames)))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> ShopTables:
        merged = dict(self._frames)
        merged.update(frames)
        return ShopTables(self.spark, self.folder, merged)


def open_tables(spark: SparkSession, folder: str) -> ShopTables:
    """The shop tables of an export folder, read lazily with declared schemas."""
    return ShopTables(spark, folder)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Taken from the session's ``spark.checkpoint.dir`` (or the checkpoint
    folder already registered with the context). Only a local session without
    either gets a fresh folder of its own, registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if root:
        if not registered:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
        return root.rstrip("/")
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder for job outputs and checkpoints"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """The output folder of one job under the work root."""
    return f"{work_root(spark)}/{job}"


def job_folder_for(spark: SparkSession, job: str, source: str) -> str:
    """The output folder of ``job`` run on input folder ``source``.

    Each input folder gets its own folder under the job's, so runs on two
    exports never overwrite each other; a rerun on the same input replaces
    its earlier output, and a stream job resumes its own progress.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_folder(spark, job)}/{tag}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output; return it re-read.

    Re-reading the written files cuts the lineage, so later stages start from
    the stored table instead of recomputing its plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work folder, and read back.

    Spark then knows its true size before it plans a join: a table of few rows
    is broadcast, and the rows it is joined with are not shuffled.
    """
    return write_table(df, f"{job_folder(df.sparkSession, 'set_aside')}/{name}-{uuid4().hex}")


def read_layouts(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read files of table ``name`` written in older and newer layouts as one table.

    Every file is read with the table's current declared schema; columns that
    an older layout lacks come back as null, and the column order and types
    are those of the current layout.
    """
    return spark.read.schema(RAW_DDL[name]).parquet(*paths)
