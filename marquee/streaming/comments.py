"""The comment jobs over a stream of comment files, with restartable state.

Comments arrive as parquet files in a landing folder.  Each job runs as a Structured Streaming
query with its progress and state in a checkpoint folder, so a stopped job started again with
the same checkpoint resumes where it left off: no file is read twice and none is skipped.
Outputs are written so that a batch that is replayed after a failure overwrites its own earlier
attempt instead of adding to it.

* :func:`run_comment_dedup` delivers each comment once.  Copies share a ``comment_id`` and may
  arrive in a later batch, and late comments must never be dropped, so deduplication keeps every
  seen id in the state store rather than expiring ids behind an event-time watermark.  The
  state is spread over the shuffle partitions by id; on a cluster it should use the RocksDB
  state store provider, which keeps it on local disk instead of the JVM heap.
* :func:`run_word_count` keeps running word counts and writes the counts changed by each batch.
* :func:`run_top_words` keeps the same counts and writes the current top words after each batch,
  looking only at the words each batch changed.
* :func:`run_daily_comments` counts comments per film and day.  It accepts that very late comments
  may be lost, and in return forgets comment ids once only such comments could repeat them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.words import tokenize
from marquee.sources.tables import FILM_COMMENTS_SCHEMA


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """The folder to watch and a file-name filter: a table stored as one file is watched in its
    parent folder, matching only its own name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return path.getParent().toString(), path.getName()
    return source, None


def read_comment_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of comment rows from the parquet files under ``source``, oldest files first.

    ``source`` is a landing folder of parquet files or a table stored as a single file.
    """
    folder, name_filter = _stream_location(spark, source)
    reader = spark.readStream.schema(FILM_COMMENTS_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def unique_comments(stream: DataFrame) -> DataFrame:
    """Each ``comment_id`` once; later copies are dropped, whatever their lateness."""
    return stream.dropDuplicates(["comment_id"])


def running_word_counts(stream: DataFrame, column: str = "text") -> DataFrame:
    """Running occurrences of every word of ``column``."""
    return tokenize(stream, column).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_comment_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every comment file now in ``source``; return the deduplicated output table.

    The parquet file sink commits each batch in its own log, and readers of ``output`` see only
    committed files, so a replayed batch never shows twice.
    """
    stream = unique_comments(read_comment_stream(spark, source, files_per_batch))
    _run(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)


def _batch_dir(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch={batch_id:09d}"


# Batches between two snapshots of the running word counts.
SNAPSHOT_EVERY = 50


def run_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Process every comment file now in ``source``; return the current word counts.

    Each batch writes the words whose count it changed into ``<output>/changes``, in a folder
    named for the batch.  Running counts only grow, so a word's current count is its largest
    written count.  Every ``snapshot_every`` batches the counts so far are also written whole to
    ``<output>/snapshots``, so a reader merges the newest snapshot with at most that many later
    change folders instead of the whole history.  A replayed batch rewrites its own folders with
    the same rows.
    """

    def write_changes(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(_batch_dir(f"{output}/changes", batch_id))
        if batch_id % snapshot_every == snapshot_every - 1:
            snapshot = _word_counts_up_to(spark, output, batch_id)
            snapshot.write.mode("overwrite").parquet(_batch_dir(f"{output}/snapshots", batch_id))

    counts = running_word_counts(read_comment_stream(spark, source, files_per_batch))
    _run(counts.writeStream.outputMode("update").foreachBatch(write_changes), checkpoint)
    return read_word_counts(spark, output)


_WORD_COUNTS = "word string, word_count bigint"
_DAILY_COMMENTS = "film_id bigint, comment_date date, comment_count bigint"


def _folders(spark: SparkSession, path: str, columns: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{columns}, batch int").parquet(path)
    except AnalysisException:
        return None


def _written_up_to(spark: SparkSession, output: str, last_batch: int, columns: str) -> DataFrame:
    """The rows after batch ``last_batch``: newest snapshot at or before it plus later changes."""
    parts = []
    snapshots = _folders(spark, f"{output}/snapshots", columns)
    since = -1
    if snapshots is not None:
        newest = snapshots.where(F.col("batch") <= last_batch).agg(F.max("batch")).first()[0]
        if newest is not None:
            since = newest
            parts.append(snapshots.where(F.col("batch") == F.lit(newest)))
    changes = _folders(spark, f"{output}/changes", columns)
    if changes is not None:
        parts.append(changes.where((F.col("batch") > since) & (F.col("batch") <= last_batch)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.drop("batch")


def _last_batch(spark: SparkSession, output: str, columns: str) -> int | None:
    changes = _folders(spark, f"{output}/changes", columns)
    return changes.agg(F.max("batch")).first()[0] if changes is not None else None


def _word_counts_up_to(spark: SparkSession, output: str, last_batch: int) -> DataFrame:
    rows = _written_up_to(spark, output, last_batch, _WORD_COUNTS)
    return rows.groupBy("word").agg(F.max("word_count").alias("word_count"))


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every word written by :func:`run_word_count`."""
    last = _last_batch(spark, output, _WORD_COUNTS)
    if last is None:
        return spark.createDataFrame([], _WORD_COUNTS)
    return _word_counts_up_to(spark, output, last)


def timely_unique_comments(stream: DataFrame, late_days: int) -> DataFrame:
    """Each ``comment_id`` once, with state for the last ``late_days`` days of comments only.

    Copies of a comment share ``posted_at``.  Once the stream is more than ``late_days`` days past that
    time, the id is forgotten and further copies are dropped as too late.
    """
    # Spark also drops rows that are late by exactly the delay; the further second keeps those.
    timely = stream.withWatermark("posted_at", f"{late_days} days 1 second")
    return timely.dropDuplicates(["comment_id", "posted_at"])


def run_daily_comments(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    late_days: int = 30,
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Process every comment file now in ``source``; return comments per film and UTC day.

    A comment counts once, however often it is delivered, and those without a film do not count.  One that
    first arrives more than ``late_days`` days behind the newest comment before it may be left out.

    Each batch writes the counts it adds into ``<output>/changes``, in a folder named for the batch, so
    the newest days can be read at once and no day is held in the stream's state.  Every
    ``snapshot_every`` batches the sums so far are written to ``<output>/snapshots``, so a reader adds at most
    that many later changes to the newest snapshot.  A replayed batch rewrites its own folders.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int"))

    def write_changes(comments: DataFrame, batch_id: int) -> None:
        added = comments.groupBy("film_id", day.alias("comment_date")).agg(F.count("*").alias("comment_count"))
        added.write.mode("overwrite").parquet(_batch_dir(f"{output}/changes", batch_id))
        if batch_id % snapshot_every == snapshot_every - 1:
            snapshot = _daily_comments_up_to(spark, output, batch_id)
            snapshot.write.mode("overwrite").parquet(_batch_dir(f"{output}/snapshots", batch_id))

    stream = read_comment_stream(spark, source, files_per_batch).where(F.col("film_id").isNotNull())
    comments = timely_unique_comments(stream.select("comment_id", "film_id", "posted_at"), late_days)
    _run(comments.writeStream.outputMode("append").foreachBatch(write_changes), checkpoint)
    return read_daily_comments(spark, output)


def _daily_comments_up_to(spark: SparkSession, output: str, last_batch: int) -> DataFrame:
    rows = _written_up_to(spark, output, last_batch, _DAILY_COMMENTS)
    return rows.groupBy("film_id", "comment_date").agg(F.sum("comment_count").alias("comment_count"))


def read_daily_comments(spark: SparkSession, output: str) -> DataFrame:
    """The current comments per film and day written by :func:`run_daily_comments`."""
    last = _last_batch(spark, output, _DAILY_COMMENTS)
    if last is None:
        return spark.createDataFrame([], _DAILY_COMMENTS)
    return _daily_comments_up_to(spark, output, last)


def run_top_words(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    k: int = 10,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every comment file now in ``source``; return the current ``k`` top words.

    After each batch the ``k`` most frequent words so far (ties by word) are written into a
    folder named for the batch; the newest folder holds the current answer.  Running counts only
    grow, so a word the batch left unchanged cannot overtake the previous top ``k``: the new top
    ``k`` is taken from the previous top ``k`` and the words whose counts the batch changed,
    never from the whole vocabulary held in the state.
    """

    def write_top(changed: DataFrame, batch_id: int) -> None:
        candidates = changed.select("word", "word_count")
        previous = _previous_top(spark, output, batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous)
        best = candidates.groupBy("word").agg(F.max("word_count").alias("word_count"))
        top = best.orderBy(F.col("word_count").desc(), F.col("word").asc()).limit(k)
        top.write.mode("overwrite").parquet(_batch_dir(output, batch_id))

    counts = running_word_counts(read_comment_stream(spark, source, files_per_batch))
    _run(counts.writeStream.outputMode("update").foreachBatch(write_top), checkpoint)
    return read_top_words(spark, output)


def _previous_top(spark: SparkSession, output: str, batch_id: int) -> DataFrame | None:
    """The top words written by the newest batch before ``batch_id``, or None before the first."""
    try:
        written = spark.read.schema("word string, word_count bigint, batch int").parquet(output)
    except AnalysisException:
        return None
    earlier = written.where(F.col("batch") < F.lit(batch_id))
    last = earlier.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return earlier.where(F.col("batch") == F.lit(last)).select("word", "word_count")


def read_top_words(spark: SparkSession, output: str) -> DataFrame:
    """The top words written by the newest batch of :func:`run_top_words`."""
    written = spark.read.schema("word string, word_count bigint, batch int").parquet(output)
    newest = written.agg(F.max("batch")).scalar()
    return (
        written.where(F.col("batch") == newest)
        .select("word", "word_count")
        .orderBy(F.col("word_count").desc(), F.col("word").asc())
    )
