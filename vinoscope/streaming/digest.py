"""Incremental feed digest with Structured Streaming.

Payloads are read as a file stream with a declared schema, parsed, scored and filtered. Published links are
the keys of a state store: the first retained entry of a link passes, later ones do not. So a batch looks up its own links only, however
many were ever published, and links can be made to expire.

* The store starts from the links that earlier digests published.
* Each batch overwrites only its own partitions of the outputs, and a batch replayed after a failure starts from the
  state before it, so it writes the same rows again, under its first date, instead of adding copies.
* The checkpoint remembers consumed files and the state, so a second run on the same input emits nothing.

A dry run has a folder of its own for checkpoint, outputs and state, so it shows each
link once and the next real run still publishes it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from vinoscope.operators import feeds
from vinoscope.session import materialize, ship_library
from vinoscope.sources.extracts import PAYLOAD_SCHEMA
from vinoscope.sources.feeds import parse_feeds, unreadable_feeds


_ENTRY_SCHEMA = ("link string, topic string, source string, fetched_at timestamp, entry_position int, "
                 "title string, entry_time timestamp, summary string, score int, terms array<string>")
#: What the state store passes on, in order.
PASSED = [*feeds.UNSEEN_COLUMNS, "problem"]
#: The store that holds such state; and no batches without input, which expiring state would ask for without end.
_SETTINGS = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
             "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class DigestPaths:
    """Folders of one incremental digest deployment."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def state(self) -> str:
        return os.path.join(self.root, "state")

    @property
    def entries(self) -> str:
        return os.path.join(self.root, "entries")

    @property
    def digest(self) -> str:
        return os.path.join(self.root, "digest")

    @property
    def unreadable(self) -> str:
        return os.path.join(self.root, "unreadable")

    @property
    def runs(self) -> str:
        return os.path.join(self.root, "runs")


_BATCH = ["stream", "batch_id"]
_STATE_SCHEMA = "link string, first_seen timestamp, stream string, batch_id int"


def _write_partition(df: DataFrame, path: str, stream: str, batch_id: int, by: Sequence[str] = ()) -> None:
    (df.withColumns({"stream": F.lit(stream), "batch_id": F.lit(batch_id)}).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*by, *_BATCH).parquet(path))


def _read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _stream_id(spark: SparkSession, paths: DigestPaths) -> str:
    """The id that the stream checkpoint keeps; batch numbers start anew with a new one."""
    return json.loads(spark.read.text(os.path.join(paths.checkpoint, "metadata")).first()[0])["id"]


def _run_date(spark: SparkSession, paths: DigestPaths, stream: str, batch_id: int) -> Column:
    """The date of the batch's first run, or today."""
    runs = _read_if_exists(spark, paths.runs, "run_date date, stream string, batch_id int")
    first = runs and runs.filter((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).select("run_date").first()
    return F.lit(first[0]) if first else F.current_date()


class FirstPublication(StatefulProcessor):
    """Passes the first entry of each link and remembers the link, for good or for ``expiry`` milliseconds.

    Rows with a ``problem`` report an unreadable payload; they pass unchanged.
    """

    def __init__(self, expiry: int | None):
        self.expiry = expiry

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.published = handle.getValueState("published", "at timestamp", self.expiry)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: TimerValues) -> None:
        self.published.update((initialState["first_seen"],))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        first = None
        for row in rows:
            if row["problem"] is not None:
                yield Row(**{c: row[c] for c in PASSED})
            elif first is None or [*row["order"].values()] < [*first["order"].values()]:
                first = row
        if first is not None and not self.published.exists():
            self.published.update((first["fetched_at"],))
            yield Row(**{c: first[c] for c in PASSED})

    def close(self) -> None:
        pass


def new_entries(payloads: DataFrame, published: DataFrame, lexicon: Sequence[tuple[int, str, int]], days: int = feeds.RECENT_DAYS,
                expiry: int | None = None) -> DataFrame:
    """From a stream of payloads, each retained link once, unless ``published`` (``link``, ``first_seen``) has it.

    Unreadable payloads come as rows with a ``problem``.
    """
    ship_library()
    retained = feeds.retain(feeds.recent(feeds.score_entries(parse_feeds(payloads), lexicon), days))
    entries = retained.withColumns({"problem": F.lit(None).cast("string"), "order": feeds.publication_order()})
    unreadable = unreadable_feeds(payloads).withColumn("link", F.concat_ws(" ", F.lit("unreadable"), "source", "fetched_at"))
    known = published.groupBy("link").agg(F.min("first_seen").alias("first_seen")).groupBy("link")
    return (entries.select(*PASSED, "order").unionByName(unreadable, allowMissingColumns=True).groupBy("link")
            .transformWithState(FirstPublication(expiry), f"{_ENTRY_SCHEMA}, problem string", "Append",
                                "ProcessingTime" if expiry else "None", known))


def write_batch(batch: DataFrame, batch_id: int, paths: DigestPaths, stream: str) -> None:
    """Write the outputs of one micro-batch of :func:`new_entries`, the published links last.

    A batch without news leaves no digest rows, but its row in ``runs`` says so.
    """
    date = _run_date(batch.sparkSession, paths, stream, batch_id)
    # Checkpointed so that all outputs hold the same rows and the state is touched once.
    rows = materialize(batch)
    new = rows.filter("problem IS NULL").drop("problem")
    _write_partition(rows.filter("problem IS NOT NULL").select("topic", "source", "fetched_at", "problem"), paths.unreadable, stream, batch_id)
    _write_partition(new, paths.entries, stream, batch_id)
    _write_partition(feeds.digest(new).withColumn("run_date", date), paths.digest, stream, batch_id, by=["run_date"])
    _write_partition(new.select("link", F.col("fetched_at").alias("first_seen")), paths.state, stream, batch_id)
    _write_partition(new.agg(F.count(F.lit(1)).alias("new_entries")).withColumn("run_date", date), paths.runs, stream, batch_id)


def start_digest_stream(spark: SparkSession, payload_path: str, seen: DataFrame,
                        lexicon: Sequence[tuple[int, str, int]], root: str, dry_run: bool = False,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None,
                        expiry: int | None = None) -> StreamingQuery:
    """Start the incremental digest over every payload file available now.

    ``payload_path`` is a folder of payload files; ``file_glob`` restricts it
    to matching file names (for a folder that also holds other tables). A dry run
    reads all files again and writes to a new folder under ``root/dry-run``. ``expiry`` lets published links be forgotten after so many
    milliseconds; by default they are kept.
    """
    paths = DigestPaths(root)
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Only a new checkpoint starts from these links; after that, its own state holds them.
    published, earlier = seen.select("link", "first_seen"), _read_if_exists(spark, paths.state, _STATE_SCHEMA)
    if earlier is not None:
        published = published.union(earlier.select("link", "first_seen"))
    if dry_run:
        paths = DigestPaths(os.path.join(root, "dry-run", uuid.uuid4().hex))
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:  # a query keeps the settings with which it starts
        return (new_entries(reader.parquet(payload_path), published, lexicon, expiry=expiry).writeStream
                .foreachBatch(lambda df, bid: write_batch(df, bid, paths, _stream_id(spark, paths)))
                .option("checkpointLocation", paths.checkpoint)
                .trigger(availableNow=True)
                .start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def emitted_digest(spark: SparkSession, root: str) -> DataFrame:
    """The digest over every entry the stream has emitted so far."""
    entries = _read_if_exists(spark, DigestPaths(root).entries, _ENTRY_SCHEMA)
    if entries is None:
        return feeds.digest(spark.createDataFrame([], _ENTRY_SCHEMA))
    return feeds.digest(entries)


def state_table(spark: SparkSession, root: str, seen: DataFrame) -> DataFrame:
    """Published links: the initial state (earliest time per link) plus links the stream emitted."""
    base = seen.groupBy("link").agg(F.min("first_seen").alias("first_seen"))
    state = _read_if_exists(spark, DigestPaths(root).state, _STATE_SCHEMA)
    if state is None:
        return base
    new = state.select("link", "first_seen")
    return base.unionByName(new.join(base.select("link"), "link", "left_anti"))
