"""The bar archive: a Parquet dataset partitioned by symbol, interval and UTC year.

Base and derived bars share one dataset. Every write puts the partitions it replaces into
folders of its own, ``<root>/write=W/symbol=S/interval=I/year=Y``, and then publishes a new
list of the folders that hold the current bars. The list appears in one step, so a write that
is stopped anywhere leaves the archive as it was, and a reader never sees half of a write.
Folders that no list names any more stay until whoever runs the storage removes them
(:meth:`BarArchive.unused_folders`). One writer at a time is assumed; a second one fails.

Bars of a day or more are few: a market has one yearly bar per year. Their markets share a
fixed number of folders (``symbol=group-NN``), for weeks and longer with all years in one, so
that the number of files doesn't grow with markets times years.

Every bar is stored with the version it came from (run, landing time, page and
position; null for plain loads), so that a late page can be compared with what is
stored. Files are sorted by ``open_time``. A removed bar leaves a row marked ``removed``,
which reads skip.

Next to the bars, the archive keeps one row per series and UTC day of base bars
(:data:`DAYS`): the day's aggregate, from which weeks, months and years are combined, and the
extent and number of its keys, from which holes are found without reading the bars.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.functions.time import utc_year
from barkeep.schema import ARCHIVE_PARTITIONS, ARCHIVE_SCHEMA, BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from barkeep.sources.files import last_matching_path, matching_paths, publish_lines, read_lines

_VERSION_TYPES = {"batch_seq": "long", "landed_at": "timestamp", "page_id": "long", "position": "int"}
# Columns that order competing versions of one bar, highest wins: first the kind of
# version (see BarArchive.upsert), then the run, the landing time, the page and the
# row's position in its page.
PRECEDENCE = ("source_rank", *_VERSION_TYPES)

# The interval label under which daily summaries of base bars are kept, and what they hold besides the bar columns.
DAYS = "days"
DAY_KEYS = ("first_key", "last_key", "grid_keys", "other_keys")
# Intervals whose markets share folders, and whether each year has folders of its own.
SHARED = {DAYS: True, "1d": True, "1w": False, "1mo": False, "1yr": False}
GROUPS = 16

STORED_SCHEMA = T.StructType([
    *BAR_SCHEMA.fields, T.StructField("batch_seq", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("removed", T.BooleanType()), *[T.StructField(name, T.LongType()) for name in DAY_KEYS], ARCHIVE_SCHEMA["year"]])
# Files also have the market of rows in shared folders, and paths the write they belong to.
_FILE_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField("market", T.StringType()), T.StructField("write", T.StringType())])


class Folder(NamedTuple):
    """Partition values as they stand in paths, which for shared folders are not those of the bars."""

    symbol: str | None
    interval: str | None
    year: str | None

    @classmethod
    def of_path(cls, path: str) -> "Folder":
        values = [unquote(part.split("=", 1)[1]) for part in path.split("/")[-3:]]
        return cls(*[None if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values])


def _group(symbol: Column) -> Column:
    return F.format_string("group-%02d", F.pmod(F.xxhash64(symbol), F.lit(GROUPS)))


def _folder_columns() -> dict[str, Column]:
    shared = F.col("interval").isin(list(SHARED))
    timeless = F.col("interval").isin([label for label, yearly in SHARED.items() if not yearly])
    return {"symbol": F.when(shared, _group(F.col("symbol"))).otherwise(F.col("symbol")),
            "year": F.when(timeless, 0).otherwise(F.col("year"))}


def _stored_layout(bars: DataFrame) -> DataFrame:
    """Bars with the stored columns; missing ones are null."""
    missing = {field.name: F.lit(None).cast(field.dataType) for field in STORED_SCHEMA
               if field.name not in bars.columns and field.name != "year"}
    return bars.withColumns(missing).withColumn("year", utc_year("open_time")).select(*STORED_SCHEMA.names)


def winners(versions: DataFrame, key=BAR_KEY, order=PRECEDENCE, extra_aggs=()) -> DataFrame:
    """The highest-precedence version of each key (ties are exact copies).

    An aggregate, not a window: ``max_by`` over the precedence struct has a
    map-side partial step, so a key with a huge number of replayed versions
    is reduced before the shuffle instead of being sorted in one task. NULL
    precedence fields rank lowest. ``extra_aggs`` are computed over all
    versions of the key alongside.
    """
    key = list(key)
    others = [c for c in versions.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_w")
    out = versions.groupBy(*key).agg(best, *extra_aggs)
    extra = [c for c in out.columns if c not in key and c != "_w"]
    return out.select(*key, *[F.col(f"_w.{c}").alias(c) for c in others], *extra)


def _below_root(path: str) -> str:
    return "/".join(path.split("/")[-4:])


class BarArchive:
    """A partitioned Parquet archive of bars at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest_list(self) -> str | None:
        return last_matching_path(self.spark, f"{self.root}/current/*.txt")

    def _current(self) -> dict[Folder, str]:
        """Path below ``root`` of every current partition."""
        newest = self._newest_list()
        return {Folder.of_path(path): path for path in read_lines(self.spark, newest)} if newest else {}

    def exists(self) -> bool:
        return self._newest_list() is not None

    def _read(self, folders: dict[Folder, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        stored = (self.spark.read.schema(_FILE_SCHEMA).option("basePath", self.root)
                  .parquet(*[f"{self.root}/{path}" for path in folders.values()]))
        if any(folder.interval in SHARED for folder in folders):
            stored = stored.withColumns({"symbol": F.coalesce("market", "symbol"), "year": utc_year("open_time")})
        return stored.select(*STORED_SCHEMA.names)

    def _stored(self, symbols=None, intervals=None, years=None) -> DataFrame:
        """Stored rows of the given partitions; only their folders are listed and opened."""
        symbols, years = symbols and set(symbols), years and {str(year) for year in years}
        chosen = {folder: path for folder, path in self._current().items()
                  if (folder.interval != DAYS if intervals is None else folder.interval in intervals)
                  and (not symbols or folder.interval in SHARED or folder.symbol in symbols)
                  and (not years or folder.year == "0" or folder.year in years)}
        stored = self._read(chosen)
        if symbols:
            stored = stored.where(F.col("symbol").isin(list(symbols)))
        if years:
            stored = stored.where(F.col("year").isin([int(year) for year in years]))
        return stored.where(F.col("removed").isNull())

    def read(self, symbols=None, intervals=None, years=None) -> DataFrame:
        """Bars with their ``year``, limited to the given partitions.

        A missing archive or partition reads as an empty table with the same columns.
        What is read stays as it was when this was called, whatever is written later.
        """
        return self._stored(symbols, intervals, years).select(*BAR_COLUMNS, "year")

    def read_bars(self, symbols=None, intervals=None, years=None) -> DataFrame:
        return self.read(symbols, intervals, years).select(*BAR_COLUMNS)

    def read_days(self, years=None) -> DataFrame:
        """The daily summaries of base bars, with their keys (see :mod:`barkeep.operators.days`)."""
        return self._stored(intervals=[DAYS], years=years).select(*BAR_COLUMNS, *DAY_KEYS)

    def has_days(self) -> bool:
        return any(folder.interval == DAYS for folder in self._current())

    def unused_folders(self) -> list[str]:
        """Partition folders that the newest list doesn't name: replaced ones, and those of writes that were stopped."""
        current = set(self._current().values())
        found = matching_paths(self.spark, f"{self.root}/write=*/symbol=*/interval=*/year=*")
        return [path for path in found if _below_root(path) not in current]

    def replace_partitions(self, bars: DataFrame) -> None:
        """Replace every partition that ``bars`` has rows for with exactly those
        rows (no merge with what is stored); other partitions stay as they are."""
        kept = [name for name in STORED_SCHEMA.names if name in bars.columns and name not in _VERSION_TYPES and name != "year"]
        self._write(_stored_layout(bars.select(*kept)))

    # An archive that does not exist has no other partitions to keep.
    write_new = replace_partitions

    def _write(self, rows: DataFrame) -> None:
        """Write one file per partition, sorted by time, and make these the current ones.

        The shuffle on the partition columns gives one writer per folder; a folder holds at
        most a year of one series, or a sixteenth of the few long bars. The number of write tasks
        is given explicitly: left to AQE, a small write would be coalesced into one task
        that creates every file in turn.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        write = f"write={uuid.uuid4().hex}"
        (rows.withColumn("market", F.when(F.col("interval").isin(list(SHARED)), F.col("symbol")))
         .withColumns(_folder_columns())
         .repartition(tasks, *ARCHIVE_PARTITIONS)
         .sortWithinPartitions(*ARCHIVE_PARTITIONS, "market", "open_time")
         .write.partitionBy(*ARCHIVE_PARTITIONS).parquet(f"{self.root}/{write}"))
        self._publish(write)

    def _publish(self, write: str) -> None:
        """Make the partitions of ``write`` the current ones, in one step."""
        newest = self._newest_list()
        number = int(newest.rsplit("/", 1)[1].removesuffix(".txt")) + 1 if newest else 0
        written = map(_below_root, matching_paths(self.spark, f"{self.root}/{write}/symbol=*/interval=*/year=*"))
        current = self._current() | {Folder.of_path(path): path for path in written}
        if current:
            publish_lines(self.spark, sorted(current.values()), f"{self.root}/current/{number:012d}.txt")

    def upsert(self, incoming: DataFrame, removals: DataFrame | None = None,
               with_stats: bool = False) -> DataFrame | None:
        """Merge ``incoming`` bars into the archive.

        Rows that carry the version fields ``batch_seq``, ``landed_at``, ``page_id``
        and ``position`` are landed versions: the highest one of a key wins, whether it
        arrives now or is stored, so a late page of an older run changes nothing. They
        replace stored rows without a version. A plain load without these fields
        replaces whatever is stored. The winner replaces the whole row, nulls included;
        stored rows without an incoming version stay.

        ``removals`` (symbol, interval, open_time) goes with plain loads and lists keys
        whose stored bar goes unless an incoming one exists: a derived bucket that no
        longer yields a bar.

        Only partitions that receive rows or removals are read and rewritten; their names,
        bounded by series and calendar, come to the driver to choose the folders.

        With ``with_stats``, returns per partition with incoming rows: rows_submitted,
        rows_replaced (distinct incoming keys already stored), rows_after and rows_new
        (distinct incoming keys not stored before).
        """
        landed = all(name in incoming.columns for name in _VERSION_TYPES)
        extra = [name for name in DAY_KEYS if name in incoming.columns]
        batch = (_stored_layout(incoming.select(*BAR_COLUMNS, *extra, *(_VERSION_TYPES if landed else ())))
                 .withColumns({"source_rank": F.lit(1 if landed else 3), "_from": F.lit("incoming")}))
        if removals is not None:
            marks = _stored_layout(removals.select(*BAR_KEY, *[
                F.lit(None).cast(BAR_SCHEMA[name].dataType).alias(name) for name in BAR_COLUMNS if name not in BAR_KEY],
                F.lit(True).alias("removed")))
            batch = batch.unionByName(marks.withColumns({"source_rank": F.lit(2), "_from": F.lit("removal")}))
        batch = batch.persist()
        try:
            return self._merge(batch, with_stats)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, with_stats: bool) -> DataFrame | None:
        current = self._current()
        if current:
            touched = batch.select(*ARCHIVE_PARTITIONS).withColumns(_folder_columns()).distinct().collect()
            current = {folder: current[folder] for folder in
                       (Folder(row["symbol"], row["interval"], str(row["year"])) for row in touched) if folder in current}
        stored = self._read(current).withColumns({"source_rank": F.col("batch_seq").isNotNull().cast("int"), "_from": F.lit("stored")})
        merged = _merged(batch.unionByName(stored) if current else batch)
        if not with_stats:
            self._write(merged.select(*STORED_SCHEMA.names))
            return None
        merged = merged.persist()  # feeds the counts and the write
        stats = _stats(merged).checkpoint(eager=True)
        self._write(merged.select(*STORED_SCHEMA.names))
        merged.unpersist()
        return stats


def _merged(versions: DataFrame) -> DataFrame:
    """Winning version per key, with the key's number of incoming rows and whether
    a bar was stored before."""
    per_key = [F.count_if(F.col("_from") == "incoming").alias("_submitted"),
               F.max((F.col("_from") == "stored") & F.col("removed").isNull()).alias("_had_stored")]
    return winners(versions, extra_aggs=per_key)


def _stats(kept: DataFrame) -> DataFrame:
    return (kept.where(F.col("removed").isNull()).groupBy(*ARCHIVE_PARTITIONS)
            .agg(F.sum("_submitted").cast("long").alias("rows_submitted"),
                 F.sum(F.when((F.col("_submitted") > 0) & F.col("_had_stored"), 1).otherwise(0))
                 .cast("long").alias("rows_replaced"),
                 F.count(F.lit(1)).alias("rows_after"),
                 F.sum(F.when((F.col("_submitted") > 0) & ~F.col("_had_stored"), 1).otherwise(0))
                 .cast("long").alias("rows_new"))
            .where(F.col("rows_submitted") > 0))
