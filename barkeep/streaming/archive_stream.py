"""Apply a stream of landed pages to the archive, one micro-batch at a time.

Pages are read with the file source (new files in a landing folder). Every micro-batch goes through ``foreachBatch``
and is applied in a fixed order: invalid pages to the quarantine, base bars
upserted into the archive, derived bars of touched buckets recomputed and
upserted, then the state, gap list or decoded rows written as this epoch's
version. The archive itself is the stream's state: precedence decides
between versions of a bar (batch_seq, landing time, page, position), which
are stored with the bars, so
arrival order, micro-batch boundaries and late pages do not change the
result, and no bar is dropped for its age (there is no watermark: a run can
mix recent bars with history years old). Progress is checkpointed; after a
stop the query resumes with the first unprocessed file, and a replayed
micro-batch overwrites its own epoch's outputs and repeats idempotent
upserts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.batches import batch_extent
from barkeep.operators.gaps import find_gaps
from barkeep.operators.refresh import derived_counts, refresh_archive
from barkeep.operators.state import merge_extents, state_layout
from barkeep.schema import PAGES_SCHEMA, SERIES, STATE_SCHEMA
from barkeep.settings import BASE_INTERVAL
from barkeep.sources.archive import BarArchive
from barkeep.sources.pages import decode_pages, rejected_pages
from barkeep.streaming import versions

GAPS_SCHEMA = "symbol string, interval string, gap_start long, next_open_time long, missing_bars long"


def page_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream of the files in ``folder`` (a path or a pattern)."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@dataclass
class ArchiveStream:
    """What a micro-batch maintains, and where."""

    spark: SparkSession
    root: str
    archive: BarArchive
    labels: list[str] = field(default_factory=list)
    as_of_ms: int | None = None
    keep_state: bool = False
    keep_gaps: bool = False
    keep_decoded: bool = False
    base_interval: str = BASE_INTERVAL
    _written: dict[str, list[int]] = field(default_factory=dict)

    def _replace_version(self, df: DataFrame, root: str, epoch: int) -> None:
        """Write this epoch's version and drop older ones that this run wrote.

        The one before stays: a micro-batch replayed after a stop builds on it.
        """
        versions.write_version(df, root, epoch)
        own = self._written.setdefault(root, [])
        if epoch not in own:
            own.append(epoch)
        while len(own) > 2:
            versions.drop_version(self.spark, root, own.pop(0))

    @property
    def state_root(self) -> str:
        return f"{self.root}/series_state"

    @property
    def gaps_root(self) -> str:
        return f"{self.root}/gaps"

    @property
    def decoded_root(self) -> str:
        return f"{self.root}/decoded"

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine"

    def start_state(self, state: DataFrame) -> None:
        versions.write_version(state_layout(state), self.state_root, versions.INITIAL_EPOCH)

    def start_gaps(self) -> None:
        gaps = find_gaps(self.archive.read_bars(intervals=[self.base_interval]))
        versions.write_version(gaps, self.gaps_root, versions.INITIAL_EPOCH)

    def apply(self, pages: DataFrame, epoch: int) -> None:
        """Apply one micro-batch of landed pages."""
        pages = pages.persist()
        versions.write_version(rejected_pages(pages), self.quarantine_root, epoch)
        decoded = decode_pages(pages).persist()
        if self.keep_decoded:
            versions.write_version(decoded.drop("batch_seq", "landed_at"), self.decoded_root, epoch)
        bars = decoded
        self.archive.upsert(bars)
        written = None
        if self.labels:
            written = derived_counts(refresh_archive(self.archive, bars, self.labels, self.base_interval))
        if self.keep_state:
            extent = batch_extent(bars)
            rows = extent.join(written, "symbol", "left") if written is not None else extent
            rows = rows.select(*SERIES, (F.col("rows") + (F.coalesce(F.col("derived_bars"), F.lit(0))
                                                         if written is not None else F.lit(0))).alias("rows_written"))
            before = versions.read_before(self.spark, self.state_root, epoch, STATE_SCHEMA)
            self._replace_version(merge_extents(before, extent, rows, self.as_of_ms), self.state_root, epoch)
        if self.keep_gaps:
            touched_series = bars.select(*SERIES).distinct()
            before = versions.read_before(self.spark, self.gaps_root, epoch, GAPS_SCHEMA)
            keys = (self.archive.read_bars(intervals=[self.base_interval])
                    .join(touched_series, list(SERIES), "left_semi"))
            kept = before.join(touched_series, list(SERIES), "left_anti")
            self._replace_version(kept.unionByName(find_gaps(keys)), self.gaps_root, epoch)
        decoded.unpersist()
        pages.unpersist()

    def run(self, stream: DataFrame, checkpoint: str | None = None, processing_time: str | None = None):
        """Apply the page stream; resumable from ``checkpoint``.

        By default everything available now is processed and the call
        returns when it is done. With ``processing_time`` (such as
        "1 minute") the query keeps running, one micro-batch per interval,
        and its handle is returned for the caller to stop.
        """
        writer = (stream.writeStream
                  .foreachBatch(lambda df, epoch: self.apply(df, epoch))
                  .option("checkpointLocation", checkpoint or f"{self.root}/_checkpoint"))
        if processing_time:
            return writer.trigger(processingTime=processing_time).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
