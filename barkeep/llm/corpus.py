"""Shared pieces of the corpus operators: input tables, saved intermediates, words."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.session import new_work_dir
from barkeep.sources.tables import table_path

# ASCII white space separates words; every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let_workers_import(spark: SparkSession) -> None:
    """Put the folder of this package on the path of Python workers.

    That suffices where executors see the same folder. Elsewhere the package must be
    installed or shipped (``--py-files``).
    """
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    known = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *known])


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(table_path(tables_dir, "documents"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage with a table that survives a lost executor, and gives
    Spark its true size for choosing joins.
    """
    let_workers_import(df.sparkSession)
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")
