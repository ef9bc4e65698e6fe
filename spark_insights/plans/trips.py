"""Taxi payment mart: a daily summary of trips by payment type.

The mart answers "how do riders pay, and what does each payment type bring
in". Three ways to keep it fresh are offered:

* :func:`refresh_payment_mart` recomputes it from one Parquet snapshot and
  replaces the target table (batch, idempotent);
* :func:`daily_payment_mart` keeps one partition per delivery day and
  replaces only the days present in the input (upsert by day);
* :mod:`spark_insights.streaming.payment_mart` folds new files in as they
  land, with progress kept in a checkpoint.

Payment types are grouped as exact text: ``'Cash'``, ``'cash'`` and
``'CREDIT CARD '`` stay apart and NULL forms its own group, so the mart shows
the data as delivered; :func:`clean_payment_summary` is the tidied view, and
:func:`late_delivery_profile` shows how late trips arrive. The aggregation is
partial on the map side, so the shuffle carries one row per payment type and
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.metrics import share_of_total
from spark_insights.sources.io import dataset_tag, output_dir, replace_table, table_location
from spark_insights.sources.tables import TAXI_TRIPS_SCHEMA, read_table, table_path

PAYMENT_MART_TABLE = "payment_mart"

#: The payment summary in SQL over table ``taxi_trips``, for checking with DuckDB.
PAYMENT_SUMMARY_SQL = """
SELECT payment_type,
       count(*)        AS trip_count,
       avg(fare)       AS avg_fare,
       avg(tips)       AS avg_tips,
       sum(trip_total) AS sum_trip_total
FROM taxi_trips
GROUP BY payment_type
"""

#: The per-delivery-day mart in SQL over table ``taxi_trips``, for checking with DuckDB.
DAILY_PAYMENT_MART_SQL = """
SELECT batch_date, payment_type,
       count(*)        AS trip_count,
       avg(fare)       AS avg_fare,
       avg(tips)       AS avg_tips,
       sum(trip_total) AS sum_trip_total
FROM taxi_trips
GROUP BY batch_date, payment_type
"""


def _summary_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare").alias("avg_fare"),
        F.avg("tips").alias("avg_tips"),
        F.sum("trip_total").alias("sum_trip_total"),
    ]


def payment_summary(trips: DataFrame) -> DataFrame:
    """Per payment type: trip count, mean fare, mean tips and total of trip totals.

    Every row counts, repeated rows included; means and the sum skip NULL
    amounts and are NULL for a group without any.
    """
    return trips.groupBy("payment_type").agg(*_summary_aggs())


def daily_payment_summary(trips: DataFrame) -> DataFrame:
    """The payment summary per delivery day (``batch_date``), not per trip day."""
    return trips.groupBy("batch_date", "payment_type").agg(*_summary_aggs())


def refresh_payment_mart(
    spark: SparkSession, snapshot_path: str, target_table: str, location: str | None = None
) -> DataFrame:
    """Recompute the payment summary from one Parquet snapshot and replace ``target_table``.

    The snapshot is read with the declared trip schema (no inference). The
    whole table is overwritten, so nothing from an earlier run survives and a
    rerun on the same snapshot yields the same table. Returns the table as
    stored (at ``location`` when given).
    """
    trips = spark.read.schema(TAXI_TRIPS_SCHEMA).parquet(snapshot_path)
    return replace_table(payment_summary(trips), target_table, location)


def daily_payment_mart(trips: DataFrame, mart_path: str) -> DataFrame:
    """Upsert the per-day payment summary into a mart partitioned by ``batch_date``.

    Uses dynamic partition overwrite: each delivery day present in ``trips``
    replaces its partition entirely, days absent from ``trips`` keep their
    earlier rows, and rerunning a day gives the same mart. Returns the whole
    mart after the write.
    """
    spark = trips.sparkSession
    (
        daily_payment_summary(trips)
        .repartition("batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(mart_path)
    )
    mart = spark.read.schema(
        "payment_type string, trip_count bigint, avg_fare double, avg_tips double, "
        "sum_trip_total double, batch_date date"
    ).parquet(mart_path)
    return mart.select("batch_date", "payment_type", "trip_count", "avg_fare", "avg_tips", "sum_trip_total")


def clean_payment_summary(trips: DataFrame) -> DataFrame:
    """The payment summary after tidying the input: each trip once, payment types normalised.

    Repeated rows of a trip count once, and payment types are trimmed and
    lower-cased so that ``'Cash'``, ``'cash'`` and ``'CASH '`` form one group
    (NULL stays its own group). Complements :func:`payment_summary`, which
    reports the data exactly as delivered.
    """
    trips = trips.select("trip_id", "payment_type", "fare", "tips", "trip_total").dropDuplicates()
    tidy = trips.withColumn("payment_type", F.lower(F.trim(F.col("payment_type"))))
    return payment_summary(tidy)


def late_delivery_profile(trips: DataFrame) -> DataFrame:
    """Trips by the number of days between the trip and the day its file was delivered.

    ``lag_days`` is ``batch_date`` minus the trip's start date; every row
    counts. ``share`` is the lag's part of all rows, which sizes how much of
    a day's mart changes when late files arrive.
    """
    lag = F.datediff(F.col("batch_date"), F.to_date("trip_start_timestamp")).alias("lag_days")
    agg = trips.groupBy(lag).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    return share_of_total(agg, "trips", "share")


CLEAN_PAYMENT_SUMMARY_SQL = """
SELECT lower(trim(payment_type)) AS payment_type,
       count(*) AS trip_count, avg(fare) AS avg_fare, avg(tips) AS avg_tips, sum(trip_total) AS sum_trip_total
FROM (SELECT DISTINCT * FROM taxi_trips)
GROUP BY lower(trim(payment_type))
"""

LATE_DELIVERY_PROFILE_SQL = """
SELECT CAST(batch_date - CAST(trip_start_timestamp AS DATE) AS INTEGER) AS lag_days, count(*) AS trips,
       count(*) / sum(count(*)) OVER () AS share
FROM taxi_trips
GROUP BY 1
"""


# -- jobs over a folder of input tables ------------------------------------------------------------


def payment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment summary over every trip in ``data_dir``."""
    return payment_summary(read_table(spark, data_dir, "taxi_trips"))


def refresh_payment_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``payment_mart`` table from the trip snapshot in ``data_dir``."""
    location = table_location(spark, data_dir, PAYMENT_MART_TABLE)
    return refresh_payment_mart(spark, table_path(data_dir, "taxi_trips"), PAYMENT_MART_TABLE, location)


def daily_payment_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivery day of ``data_dir``'s trips into that source's daily mart."""
    mart_path = output_dir(spark, "daily_payment_mart", dataset_tag(data_dir))
    return daily_payment_mart(read_table(spark, data_dir, "taxi_trips"), mart_path)


def clean_payment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_payment_summary(read_table(spark, data_dir, "taxi_trips"))


def late_delivery_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_profile(read_table(spark, data_dir, "taxi_trips"))
