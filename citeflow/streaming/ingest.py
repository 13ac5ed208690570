"""Incremental ingest of fetched records with Structured Streaming.

The raw fetch table is read as a file stream by two queries, each with its own
checkpoint, with ``as_of`` the UTC date of each row's ``fetched_at``:

* the article query normalizes every row. Incomplete ones go to
  ``quarantine/``. For each article, Spark's state store keeps when its
  earliest complete record was fetched (``fetched_at``, then smaller
  ``batch_id``). A record goes to ``articles/`` if it is earlier than that, so
  an early fetch that arrives after a later one still counts. ``read_articles``
  gives the earliest record of each article. Optionally, articles never seen
  before are delivered as JSON-array payloads;
* the lateness query decodes nothing. Rows more than ``late_after`` behind the
  newest ``fetched_at`` before them, in file order, go to ``late/`` as well (an
  event-time watermark).

``read_articles``, ``quarantine/`` and ``late/`` are the same however the files
are cut into micro-batches. Late rows still count for the articles.

Every micro-batch writes into folders named by its ID (``batch=<id>``) and
overwrites them. One that Spark replays after a failure or restart therefore
rewrites the same folders instead of adding rows twice; together with the
checkpoint this makes every output exactly-once.

The state is two numbers for each article, never a text, and a micro-batch
touches only the articles in it. It is spread over as many partitions as
``spark.sql.shuffle.partitions`` says at the first start; later changes of that
setting don't apply. For very many articles, let the session keep state on disk
with Spark's RocksDB provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructField, StructType

from citeflow.functions.text import utc_date
from citeflow.operators import normalize as N
from citeflow.operators import wire as W
from citeflow.operators.batching import assign_batches
from citeflow.session import child_names, ship_package
from citeflow.sinks import delivery as D
from citeflow.sinks import index as IX

OUTPUT_COLUMNS = ("pmid", "fetched_at", "title", "abstract", "article_date")
RAW_COLUMNS = ("pmid", "batch_id", "fetched_at", "xml")
#: Files that one micro-batch takes at most; it keeps their rows on executor disks while it runs.
FILES_PER_TRIGGER = 1000
#: Bytes of files that a micro-batch of the incremental ingest takes, so that its tasks don't grow with the backlog.
BYTES_PER_TRIGGER = 128 << 20
_BLOCK_ROWS = 1 << 16  # rows of a file that one task puts in order to find late ones
_SLICE_ARTICLES = 50_000  # articles that one task numbers when cutting payloads
_REJECT_GROUPS = 4096  # groups over which incomplete rows, which need no state, are spread


def read_fetch_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The raw fetch table (a Parquet file or folder) as a stream, with each row's ``_file`` and ``_row`` in it.

    Without a number of files, a micro-batch takes ``BYTES_PER_TRIGGER``, but one file at least.
    """
    schema = spark.read.parquet(path).select(*RAW_COLUMNS).schema
    most = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    reader = spark.readStream.schema(schema).option(*most)
    if child_names(spark, path) == [os.path.basename(path)]:
        # A single Parquet file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return reader.parquet(path).select(*RAW_COLUMNS, place.alias("_file"), F.col("_metadata.row_index").alias("_row"))


def normalize_stream_rows(rows: DataFrame) -> DataFrame:
    """Normalize each row on its own with ``as_of`` the UTC date of its fetch."""
    return N.normalize_records(rows, utc_date(F.col("fetched_at")), keep=("batch_id", "fetched_at", "xml"))


def _previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier micro-batches wrote. A replayed one must not see what came after it."""
    earlier = [n for n in child_names(spark, path) if n.startswith("batch=") and int(n.removeprefix("batch=")) < batch_id]
    if not earlier:
        return None
    return spark.read.option("basePath", path).parquet(*[f"{path}/{name}" for name in earlier])


def _behind(rows: DataFrame, newest, late_after: str) -> DataFrame:
    """``_file, _row`` of the rows too far behind the newest ``fetched_at`` before them.

    Each block of rows is put in order by itself; what earlier blocks have
    seen comes from a table with one row for each block.
    """
    times = rows.select("_file", "_row", "fetched_at", F.floor(F.col("_row") / _BLOCK_ROWS).alias("_block"))
    before = lambda w: F.max("fetched_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    blocks = times.groupBy("_file", "_block").agg(F.max("fetched_at").alias("fetched_at"))
    blocks = blocks.select("_file", "_block", before(Window.orderBy("_file", "_block")).alias("_blocks_before"))
    ordered = times.withColumn("_rows_before", before(Window.partitionBy("_file", "_block").orderBy("_row")))
    seen = F.greatest("_rows_before", "_blocks_before", F.lit(newest).cast("timestamp"))
    return ordered.join(blocks, ["_file", "_block"]).filter(F.col("fetched_at") < seen - F.expr(f"INTERVAL {late_after}")).select("_file", "_row")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def _judged(rows: DataFrame) -> DataFrame:
    """Normalized rows as the article query passes them on.

    Complete ones have group 0 and carry their article, the others are spread
    over groups of their own and carry the raw cell.
    """
    done = F.col("is_complete")
    spread = F.pmod(F.xxhash64("batch_id", "fetched_at", "xml"), F.lit(_REJECT_GROUPS)) + 1
    return normalize_stream_rows(rows).select(
        F.when(done, F.col("pmid")).alias("article"), F.when(done, F.lit(0)).otherwise(spread).cast("bigint").alias("reject_group"),
        "pmid", F.coalesce(F.unix_micros("fetched_at"), F.lit(0)).alias("fetched_us"), F.coalesce("batch_id", F.lit(0)).cast("bigint").alias("batch_id"),
        *[F.when(done, F.col(c)).alias(c) for c in ("title", "abstract", "article_date")],
        F.when(done, F.greatest(F.size("mesh_headings"), F.lit(0))).otherwise(0).alias("n_headings"),
        F.when(done, W.wire_document(utc_date(F.col("fetched_at")))).alias("doc"),
        "reject_reason", F.when(~done, F.col("xml")).alias("xml"),
    )


def _keep_earliest(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """An article's record if it is earlier than the one in the state; incomplete rows pass."""
    if key[1]:
        for part in parts:
            yield part.assign(is_new=False)
        return
    held = tuple(state.get) if state.exists else None
    earliest, record = held, None
    for part in parts:
        fetches = list(zip(part["fetched_us"].tolist(), part["batch_id"].tolist(), strict=True))
        first = min(range(len(fetches)), key=fetches.__getitem__, default=None)
        if first is not None and (earliest is None or fetches[first] < earliest):
            earliest, record = fetches[first], part.iloc[[first]]
    if record is not None:
        state.update(earliest)
        yield record.assign(is_new=held is None)


def earliest_articles(rows: DataFrame) -> DataFrame:
    """The stream of articles whose earliest complete record is new or has changed, and of all incomplete rows."""
    judged = _judged(rows)
    schema = StructType([*judged.schema.fields, StructField("is_new", BooleanType())])
    kept = judged.groupBy("article", "reject_group").applyInPandasWithState(
        _keep_earliest, schema, "fetched_us bigint, batch_id bigint", "update", GroupStateTimeout.NoTimeout)
    return kept.withColumn("fetched_at", F.timestamp_micros("fetched_us"))


class ArticleWriter:
    """The ``foreachBatch`` handler of the article query (see the module notes)."""

    def __init__(self, out_dir: str, transport_factory: Callable[[], D.Transport] | None = None, payload_size: int = 250):
        self.out_dir = out_dir
        self.transport_factory = transport_factory
        self.payload_size = payload_size

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()  # both outputs come from one pass over the state
        try:
            _write_batch(rows.filter("reject_group > 0").select("pmid", "batch_id", "fetched_at", "reject_reason", "xml"), self.path("quarantine"), batch_id)
            _write_batch(rows.filter("reject_group = 0").select(*OUTPUT_COLUMNS, "batch_id", "is_new", "n_headings", "doc"), self.path("articles"), batch_id)
        finally:
            rows.unpersist()
        if self.transport_factory is not None:
            self._deliver(batch.sparkSession, batch_id)

    def _deliver(self, spark: SparkSession, batch_id: int) -> None:
        new = spark.read.parquet(os.path.join(self.path("articles"), f"batch={batch_id}")).filter("is_new").select("pmid", "doc")
        slices = max(1, math.ceil(new.count() / _SLICE_ARTICLES))
        cut = assign_batches(new.withColumn("slice", F.pmod(F.xxhash64("pmid"), F.lit(slices))), self.payload_size, ["pmid"], ["slice"])
        docs = cut.select("pmid", "doc", (F.col("slice") * (1 << 20) + F.col("batch_no")).alias("chunk"))
        payloads = W.pack_payloads(docs, "chunk", ("pmid",))
        # A replayed micro-batch resends the same payloads with the same
        # idempotency keys and rewrites its own receipt folder.
        receipts = os.path.join(self.path("receipts"), f"batch={batch_id}")
        D.deliver(payloads, self.transport_factory, receipts, ("chunk",), mode="overwrite")


class LateWriter:
    """The ``foreachBatch`` handler of the lateness query; ``progress/`` holds the newest fetch of each micro-batch."""

    def __init__(self, out_dir: str, late_after: str = "3 days"):
        self.late, self.progress = os.path.join(out_dir, "late"), os.path.join(out_dir, "progress")
        self.late_after = late_after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A text in memory takes several times the room it has in its file, so only the times are kept.
        times = batch.select("_file", "_row", "fetched_at").persist()
        try:
            progress = _previous(batch.sparkSession, self.progress, batch_id)
            newest = progress.agg(F.max("max_fetched_at")).first()[0] if progress is not None else None
            # Merged by row, late texts are dealt out evenly; a broadcast would leave a file's texts to the task that read them.
            late = batch.join(_behind(times, newest, self.late_after).hint("merge"), ["_file", "_row"], "left_semi")
            _write_batch(late.select(*RAW_COLUMNS), self.late, batch_id)
            _write_batch(times.agg(F.max("fetched_at").alias("max_fetched_at")), self.progress, batch_id)
        finally:
            times.unpersist()


def _start_late_rows(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None, late_after: str) -> StreamingQuery:
    return (read_fetch_stream(spark, source_path, max_files_per_trigger).writeStream
            .foreachBatch(LateWriter(out_dir, late_after)).option("checkpointLocation", os.path.join(checkpoint, "late"))
            .trigger(availableNow=True).start())


def run_late_rows(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, late_after: str = "3 days") -> None:
    """Only the lateness query: process everything new in ``source_path`` and stop."""
    _start_late_rows(spark, source_path, out_dir, checkpoint, max_files_per_trigger, late_after).awaitTermination()


def run_incremental_ingest(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, late_after: str = "3 days",
                           transport_factory: Callable[[], D.Transport] | None = None) -> None:
    """Process everything new in ``source_path`` (``availableNow``) with both queries and stop."""
    ship_package(spark)
    late = _start_late_rows(spark, source_path, out_dir, checkpoint, max_files_per_trigger, late_after)
    try:
        articles = (earliest_articles(read_fetch_stream(spark, source_path, max_files_per_trigger)).writeStream
                    .foreachBatch(ArticleWriter(out_dir, transport_factory)).outputMode("update")
                    .option("checkpointLocation", os.path.join(checkpoint, "articles"))
                    .trigger(availableNow=True).start())
        articles.awaitTermination()
        late.awaitTermination()
    finally:
        late.stop()


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """One of the ingest's output tables; None if nothing was written yet."""
    path = os.path.join(out_dir, name)
    return spark.read.option("basePath", path).parquet(path) if child_names(spark, path) else None


def read_articles(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Each ingested article once, by its earliest complete record: the output columns and ``n_headings``."""
    written = read_output(spark, out_dir, "articles")
    if written is None:
        return None
    record = F.struct(*OUTPUT_COLUMNS, "n_headings")
    return written.groupBy("pmid").agg(F.min_by(record, F.struct("fetched_at", "batch_id")).alias("record")).select("record.*")


def run_stream_quarantine(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                          max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Stream every incomplete fetched row to a Parquet table (file sink: exactly once)."""
    rows = normalize_stream_rows(read_fetch_stream(spark, source_path, max_files_per_trigger))
    q = (rows.filter(~F.col("is_complete")).select("pmid", "batch_id", "fetched_at", "reject_reason", "xml")
         .writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def run_stream_upsert(spark: SparkSession, source_path: str, table_root: str, checkpoint: str,
                      max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Keep a keyed article table current from the stream (merge per micro-batch, idempotent)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        complete = normalize_stream_rows(batch).filter("is_complete")
        IX.merge_into_keyed(batch.sparkSession, complete, table_root)

    q = (read_fetch_stream(spark, source_path, max_files_per_trigger).writeStream
         .foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def daily_new_counts(articles: DataFrame) -> DataFrame:
    """Newly ingested articles per UTC day of their fetch, from ``read_articles``.

    Counting the table that the stream keeps, not the rows that pass by, gives
    the same counts after a replay, and moves an article to its right day when
    an earlier fetch arrives late.
    """
    return articles.groupBy(utc_date(F.col("fetched_at")).alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("new_articles"),
        F.count_if(F.col("n_headings") > 0).alias("new_with_headings"),
    )
