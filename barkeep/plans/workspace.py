"""Where a job run keeps the tables it writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barkeep.operators.days import day_summaries
from barkeep.operators.resample import resample
from barkeep.session import new_work_dir
from barkeep.sources.archive import BarArchive
from barkeep.sources.tables import read_stored_bars


@dataclass
class Workspace:
    """Output folders of one job run: archive, state versions, quarantine."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "Workspace":
        return cls(spark, new_work_dir(spark, purpose))

    @property
    def archive(self) -> BarArchive:
        return BarArchive(self.spark, f"{self.root}/archive")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def with_rollups(bars: DataFrame, labels) -> DataFrame:
    """Base bars with their derived bars and daily summaries: the content of a complete archive."""
    return (bars.unionByName(resample(bars, labels))
            .unionByName(day_summaries(bars), allowMissingColumns=True))


def archive_from_candles(spark: SparkSession, tables_dir: str, purpose: str) -> Workspace:
    """A workspace whose archive starts as the stored ``candles`` table.

    ``candles`` is the archive's content in flat form; the job needs it in the
    partitioned layout it maintains.
    """
    ws = Workspace.create(spark, purpose)
    ws.archive.write_new(read_stored_bars(spark, tables_dir))
    return ws


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a small result table as a new folder and return its read-back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept in ``folder``: as a finished attempt wrote it, else made and written now.

    Every attempt writes to a folder of its own, so one that was stopped half-way is
    passed over and nothing is ever deleted.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    finished = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if finished:
        return spark.read.parquet(finished[0].getPath().getParent().toString())
    return write_table(make(), f"{folder}/{uuid.uuid4().hex[:12]}")
