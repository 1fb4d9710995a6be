"""Small tables kept as one folder per micro-batch epoch.

A micro-batch writes its version to ``<root>/epoch=<n>`` with overwrite, so a
micro-batch replayed after a restart replaces its own output instead of
adding a second copy. The version a micro-batch builds on is the newest one
strictly before its own epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INITIAL_EPOCH = -1


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:08d}" if epoch >= 0 else f"{root}/initial"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, root: str, epoch: int) -> bool:
    marker, fs = _file_system(spark, f"{epoch_path(root, epoch)}/_SUCCESS")
    return fs.exists(marker)


def drop_version(spark: SparkSession, root: str, epoch: int) -> None:
    """Remove one version; only for versions the caller wrote itself."""
    path, fs = _file_system(spark, epoch_path(root, epoch))
    fs.delete(path, True)


def list_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs with a committed version under ``root`` (folders with a _SUCCESS marker)."""
    path, fs = _file_system(spark, root)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    epochs = [int(name.split("=", 1)[1]) for name in names if name.startswith("epoch=")]
    epochs += [INITIAL_EPOCH] * ("initial" in names)
    return sorted(epoch for epoch in epochs if _committed(spark, root, epoch))


def write_version(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def read_before(spark: SparkSession, root: str, epoch: int, schema: StructType) -> DataFrame:
    """The newest version strictly before ``epoch``.

    Micro-batches are numbered one after another, so this looks back from ``epoch``
    and normally finds the version at the first try, however many there are.
    """
    for earlier in range(epoch - 1, INITIAL_EPOCH - 1, -1):
        if _committed(spark, root, earlier):
            return spark.read.schema(schema).parquet(epoch_path(root, earlier))
    raise FileNotFoundError(f"no version before epoch {epoch} under {root}")


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    epochs = list_epochs(spark, root)
    if not epochs:
        raise FileNotFoundError(f"no version under {root}")
    return spark.read.schema(schema).parquet(epoch_path(root, epochs[-1]))


def read_all_epochs(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Union of every epoch's rows (append-style outputs such as decoded rows)."""
    epochs = [e for e in list_epochs(spark, root) if e >= 0]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[epoch_path(root, e) for e in epochs])
