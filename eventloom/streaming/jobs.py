"""Streaming jobs over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventloom.functions import is_app, utc_date
from eventloom.plans import attribution as attr
from eventloom.plans import ingest, web
from eventloom.plans.storage import scratch_root
from eventloom.schemas import ATTRIBUTION_COLUMNS, TAG_COLUMNS
from eventloom.sources.pages import PAGE_KEY, explode_records
from eventloom.sources.tables import read_or_empty, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files (a one-file table is one batch)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader: DataStreamReader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(pages: DataFrame) -> DataFrame:
    """Staged event rows from a stream of saved pages; a page seen before is dropped."""
    distinct = pages.dropDuplicates(PAGE_KEY)
    return ingest.stage(explode_records(distinct), lenient=True)


def utm_stream(web_rows: DataFrame) -> DataFrame:
    return web.tags_long(web.enrich(web_rows))


def metrics_batch_writer(out: str):
    """Write the complete daily counts of each micro-batch (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def first_touch_changes(out: str):
    """Append the users whose first touch changed in a micro-batch, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)

    return write


def latest_first_touch(changes: DataFrame) -> DataFrame:
    """The final first touch per user from the appended changes (min is idempotent on replays)."""
    best = F.min(F.struct("visited_at", "id", *TAG_COLUMNS)).alias("_b")
    return changes.groupBy("user_id").agg(best).select(
        "user_id", F.col("_b.visited_at").alias("visited_at"), *[F.col(f"_b.{c}").alias(c) for c in TAG_COLUMNS]
    )


# ---------------------------------------------------------------- jobs


def stream_ingest_events(spark: SparkSession, root: str, *, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest saved pages as a stream into staged rows, exactly once across restarts."""
    work = work or scratch_root(spark, "stream-ingest")
    staged = ingest_stream(stream_table(spark, root, "api_pages", files_per_batch=files_per_batch))
    q = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/staged")
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/staged")


def stream_utm_extraction(spark: SparkSession, root: str, *, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Campaign tags of staged web events as they arrive, appended per batch."""
    work = work or scratch_root(spark, "stream-utm")
    tags = utm_stream(stream_table(spark, root, "web_staged", files_per_batch=files_per_batch))
    q = (
        tags.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/tags")
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/tags")


def stream_daily_metrics(spark: SparkSession, root: str, *, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily app and web counts maintained over the stored events read as a stream.

    No watermark: a late row of any earlier day still updates that day. The
    state holds one row per day.
    """
    work = work or scratch_root(spark, "stream-metrics")
    ev = stream_table(spark, root, "event_store", files_per_batch=files_per_batch)
    counts = ev.groupBy(utc_date("created_at").alias("date")).agg(
        F.count_if(is_app()).alias("nb_app_events"), F.count_if(~is_app()).alias("nb_web_events")
    )
    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(metrics_batch_writer(f"{work}/metrics"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/metrics")


def stream_first_touch_attribution(
    spark: SparkSession, root: str, *, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each new user's first tagged web visit, kept up to date as staged web events stream in.

    Users present in the stored attribution table are removed by a
    stream-static anti join; the per-user minimum lives in the state store
    and every changed user is appended once per micro-batch.
    """
    work = work or scratch_root(spark, "stream-attribution")
    history = spark.read.parquet(table_path(root, "attribution_store")).select("user_id").distinct()
    web_rows = stream_table(spark, root, "web_staged", files_per_batch=files_per_batch)
    visits = attr.tagged_visits(web_rows).join(history, "user_id", "left_anti")
    best = F.min(F.when(F.col("tagged"), F.struct(F.col("created_at").alias("visited_at"), "id", *TAG_COLUMNS))).alias("_b")
    firsts = visits.groupBy("user_id").agg(best).where(F.col("_b").isNotNull()).select(
        "user_id", "_b.visited_at", "_b.id", *[F.col(f"_b.{c}").alias(c) for c in TAG_COLUMNS]
    )
    q = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(first_touch_changes(f"{work}/changes"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return latest_first_touch(read_or_empty(spark, f"{work}/changes", firsts.schema)).select(*ATTRIBUTION_COLUMNS)
