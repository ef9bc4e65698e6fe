"""Keep the payment marts current as trip files land in a folder.

Trip files arrive append-only in a landing folder. A Structured Streaming
query reads each new file once (the file source records processed paths in
its checkpoint, so a restart neither skips nor repeats a file, and a file
rewritten in place is not read again), keeps the running per-payment-type
aggregate in its state store, and after every micro-batch replaces the mart
table with the complete summary so far. Late trips (delivered days after
they happened) count like any other row: there is no watermark, because the
mart sums over all time and its state holds one row per payment type.

``available_now=True`` processes everything that has landed and then stops,
which suits a scheduler-driven run; ``False`` keeps the query running.

:func:`refresh_days_on_arrival` keeps the per-delivery-day mart instead: each
micro-batch names the days it touches and those days are recomputed from all
their landed files and replaced, so the stream needs no aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spark_insights.plans.trips import daily_payment_mart, payment_summary
from spark_insights.sources.io import replace_table
from spark_insights.sources.tables import TAXI_TRIPS_SCHEMA


#: Beyond the age of any file. By default the file source leaves out files dated a week before the
#: newest one and forgets that it has read them, so late files would be lost and touched ones counted twice.
MAX_FILE_AGE = "36500d"


def refresh_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    mart_table: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    mart_location: str | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Start the incremental mart refresh; returns the running query.

    With ``available_now`` the query stops by itself once every landed file
    is processed; call ``awaitTermination()`` on it to wait. The mart is
    stored at ``mart_location`` when given.

    The running state holds one row per payment type, so it is kept in
    ``state_partitions`` partitions; the query runs in a clone of the session
    with that setting, leaving the caller's session unchanged. A restart
    keeps the partitioning recorded in the checkpoint.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    reader = spark.readStream.schema(TAXI_TRIPS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trips = reader.parquet(landing_dir)

    def _replace_mart(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, mart_table, mart_location)

    writer = (
        payment_summary(trips)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_mart)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"payment_mart_refresh_{mart_table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_until_caught_up(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, mart_table: str, mart_location: str | None = None
) -> DataFrame:
    """Process every file landed so far, then return the mart table."""
    query = refresh_on_arrival(
        spark, landing_dir, checkpoint_dir, mart_table, available_now=True, mart_location=mart_location
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    # Micro-batches replace the table from the query's own session; drop this
    # session's cached file listing of it before reading.
    spark.catalog.refreshTable(mart_table)
    return spark.table(mart_table)


def refresh_days_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    mart_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the per-delivery-day mart current as trip files land.

    Each micro-batch only names the delivery days it touches; those days are
    recomputed from every file landed for them and their mart partitions are
    replaced (see :func:`~spark_insights.plans.trips.daily_payment_mart`).
    The stream keeps no aggregation state, a replayed batch rewrites the same
    days, and days not touched keep their rows. Reading the landing folder
    filtered by day prunes partitions when files land under
    ``batch_date=...`` folders.
    """
    reader = spark.readStream.schema(TAXI_TRIPS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(landing_dir).select("batch_date")

    def _replace_days(batch: DataFrame, batch_id: int) -> None:
        # The days of one micro-batch are a short list.
        days = [r["batch_date"] for r in batch.distinct().collect()]
        if not days:
            return
        landed = batch.sparkSession.read.schema(TAXI_TRIPS_SCHEMA).parquet(landing_dir)
        daily_payment_mart(landed.where(F.col("batch_date").isin(days)), mart_path)

    writer = (
        arrivals.writeStream.outputMode("append")
        .foreachBatch(_replace_days)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_days_until_caught_up(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, mart_path: str
) -> DataFrame:
    """Process every trip file landed so far into the per-day mart, then return the mart."""
    query = refresh_days_on_arrival(spark, landing_dir, checkpoint_dir, mart_path, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    mart = spark.read.schema(
        "payment_type string, trip_count bigint, avg_fare double, avg_tips double, "
        "sum_trip_total double, batch_date date"
    ).parquet(mart_path)
    return mart.select("batch_date", "payment_type", "trip_count", "avg_fare", "avg_tips", "sum_trip_total")
