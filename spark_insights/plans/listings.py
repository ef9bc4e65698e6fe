"""Property listings: outlier trimming, liquidity, seasonality and localities.

Inputs: ``flats`` (one row per listed flat), ``advertisement`` (one row per
listing, same ``id``), and the lookups ``city`` and ``settlement_type``.

Outliers are trimmed by exact discrete percentiles of all flats: area, rooms,
balconies and ceiling height must lie below their 99th percentile and the
ceiling above its 1st. The bounds are computed once by the distributed
selection in :mod:`spark_insights.operators.percentiles` and enter the trim
as literals, so the comparisons are pushed into the Parquet scan of
``flats``. Callers running several analyses can compute
:func:`trim_bounds` once and pass it to each.

The analyses take an optional publication ``period`` to restrict listings
to a study window; by default every listing counts. Means and shares are
rounded half away from zero to 2 places, and a mean a hair beside a rounding
tie counts as the tie. Price per square metre is the mean of per-listing
ratios, not a ratio of sums.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from spark_insights.functions.columns import range_bucket, round_half_even, round_half_up, safe_ratio
from spark_insights.operators.metrics import share_of_total
from spark_insights.operators.percentiles import (
    discrete_percentile_agg,
    exact_percentiles,
    grouped_discrete_percentile,
    percentile_bounds,
    percentile_trim,
)
from spark_insights.operators.profiling import describe_values
from spark_insights.operators.survival import survival_curve
from spark_insights.sources.tables import read_table

#: City id of the metro city, and its name.
METRO_CITY_ID = "Q7NR"
METRO_CITY_NAME = "Северогорск"
#: Settlement type of towns.
TOWN_TYPE = "город"
#: Time-on-market buckets in days, inclusive; everything else is over half a year.
DURATION_BUCKETS = [(1, 30, "month"), (31, 90, "quarter"), (91, 180, "half_year")]
DURATION_DEFAULT = "over_half_year"
#: Upper and lower trimming shares.
UPPER_SHARE = 0.99
LOWER_SHARE = 0.01

#: Whole square metres by which the areas of comparable flats may differ.
COMPARABLE_AREA_RANGE = 5

FLAT_COLUMNS = [
    "id",
    "city_id",
    "type_id",
    "total_area",
    "rooms",
    "ceiling_height",
    "floors_total",
    "living_area",
    "floor",
    "is_apartment",
    "open_plan",
    "kitchen_area",
    "balcony",
    "airports_nearest",
    "parks_around3000",
]


@dataclass(frozen=True)
class TrimBounds:
    """Outlier bounds of the flats table; ``None`` where a column has no values."""

    area_p99: float | None
    rooms_p99: int | None
    balcony_p99: float | None
    ceiling_p99: float | None
    ceiling_p01: float | None


_BOUNDS_SCHEMA = StructType(
    [
        StructField("area_p99", DoubleType()),
        StructField("rooms_p99", IntegerType()),
        StructField("balcony_p99", DoubleType()),
        StructField("ceiling_p99", DoubleType()),
        StructField("ceiling_p01", DoubleType()),
    ]
)


def _int_or_none(v: float | None) -> int | None:
    return None if v is None else int(v)


def trim_bounds(flats: DataFrame) -> TrimBounds:
    """Exact discrete percentile bounds over all flats, NULLs ignored."""
    upper = {c: UPPER_SHARE for c in ("total_area", "rooms", "balcony", "ceiling_height")}
    b = percentile_bounds(flats, upper=upper, lower={"ceiling_height": LOWER_SHARE})
    return TrimBounds(
        area_p99=b["total_area"][1],
        rooms_p99=_int_or_none(b["rooms"][1]),
        balcony_p99=b["balcony"][1],
        ceiling_p99=b["ceiling_height"][1],
        ceiling_p01=b["ceiling_height"][0],
    )


def flat_trim_bounds(flats: DataFrame, bounds: TrimBounds | None = None) -> DataFrame:
    """The trim bounds as a one-row table."""
    b = bounds or trim_bounds(flats)
    row = (b.area_p99, b.rooms_p99, b.balcony_p99, b.ceiling_p99, b.ceiling_p01)
    return flats.sparkSession.createDataFrame([row], _BOUNDS_SCHEMA)


def flat_trim_bounds_approx(flats: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Approximate trim bounds in one pass, for very large flat tables.

    ``percentile_approx`` returns an actual column value whose rank is within
    ``n / accuracy`` of the exact one; the default keeps that at 0.0004 n,
    inside a tolerance of 0.001 n with room to spare, while keeping the
    sketch small.
    """
    up = float(UPPER_SHARE)
    low = float(LOWER_SHARE)
    return flats.agg(
        F.percentile_approx("total_area", up, accuracy).cast("double").alias("area_p99"),
        F.percentile_approx("rooms", up, accuracy).cast("int").alias("rooms_p99"),
        F.percentile_approx("balcony", up, accuracy).cast("double").alias("balcony_p99"),
        F.percentile_approx("ceiling_height", up, accuracy).cast("double").alias("ceiling_p99"),
        F.percentile_approx("ceiling_height", low, accuracy).cast("double").alias("ceiling_p01"),
    )


def clean_flats(flats: DataFrame, bounds: TrimBounds | None = None) -> DataFrame:
    """Flats strictly inside the trim bounds.

    Area must be below its bound (a NULL area is dropped); rooms and
    balconies below theirs or NULL; ceiling height strictly between its two
    bounds or NULL. Rows equal to a bound go. Columns are unchanged.
    """
    b = bounds or trim_bounds(flats)
    limits = {
        "total_area": (None, b.area_p99),
        "rooms": (None, b.rooms_p99),
        "balcony": (None, b.balcony_p99),
        "ceiling_height": (b.ceiling_p01, b.ceiling_p99),
    }
    return percentile_trim(flats, limits, keep_null=("rooms", "balcony", "ceiling_height"))


def region_of(city_id: str | Column = "city_id", metro_id: str = METRO_CITY_ID) -> Column:
    """``'metro'`` for the metro city, ``'province'`` otherwise, NULL for an unknown city."""
    c = F.col(city_id) if isinstance(city_id, str) else city_id
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == metro_id, F.lit("metro")).otherwise(
        F.lit("province")
    )


def price_per_m2() -> Column:
    """Listing price over total area; NULL when the area is 0 or missing."""
    return safe_ratio("last_price", "total_area")


Period = tuple[dt.date, dt.date]


def published_in(ads: DataFrame, period: Period | None) -> DataFrame:
    """Listings first published within ``period`` (both ends in); all listings when ``None``."""
    if period is None:
        return ads
    return ads.where(F.col("first_day_exposition").between(F.lit(period[0]), F.lit(period[1])))


def _town_listings(
    ads: DataFrame,
    flats: DataFrame,
    types: DataFrame,
    bounds: TrimBounds | None,
    town_type: str,
    period: Period | None = None,
) -> DataFrame:
    towns = types.where(F.col("type") == town_type).select("type_id")
    return clean_flats(flats, bounds).join(towns, "type_id").join(published_in(ads, period), "id")


def liquidity_segments(
    ads: DataFrame,
    flats: DataFrame,
    types: DataFrame,
    bounds: TrimBounds | None = None,
    town_type: str = TOWN_TYPE,
    metro_id: str = METRO_CITY_ID,
    period: Period | None = None,
) -> DataFrame:
    """Removed town listings by region and time on market.

    Per region (metro, province or NULL) and duration bucket: listings, their
    share of all removed town listings, mean price per m², area and ceiling
    height, and discrete medians of rooms, balconies and floor. Medians use
    ``percentile_disc``, whose per-group state is bounded by the few distinct
    values of these count columns.
    """
    rows = _town_listings(ads, flats, types, bounds, town_type, period).where(F.col("days_exposition").isNotNull())
    labelled = rows.select(
        region_of("city_id", metro_id).alias("region"),
        range_bucket("days_exposition", DURATION_BUCKETS, DURATION_DEFAULT).alias("bucket"),
        price_per_m2().alias("ppm"),
        "total_area",
        "ceiling_height",
        "rooms",
        "balcony",
        "floor",
    )
    agg = labelled.groupBy("region", "bucket").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("ppm").alias("ppm"),
        F.avg("total_area").alias("area"),
        F.avg("ceiling_height").alias("ceiling"),
        discrete_percentile_agg("rooms", 0.5).alias("med_rooms"),
        discrete_percentile_agg("balcony", 0.5).alias("med_balcony"),
        discrete_percentile_agg("floor", 0.5).alias("med_floor"),
    )
    agg = share_of_total(agg, "listings", "share")
    return agg.select(
        "region",
        "bucket",
        F.col("listings").cast("bigint").alias("listings"),
        round_half_up("share", 2).alias("listing_share"),
        round_half_up("ppm", 2).alias("avg_price_m2"),
        round_half_up("area", 2).alias("avg_total_area"),
        round_half_up("ceiling", 2).alias("avg_ceiling_height"),
        F.col("med_rooms").cast("int").alias("med_rooms"),
        F.col("med_balcony").cast("double").alias("med_balcony"),
        F.col("med_floor").cast("int").alias("med_floor"),
    )


def listing_seasonality(
    ads: DataFrame,
    flats: DataFrame,
    types: DataFrame,
    bounds: TrimBounds | None = None,
    town_type: str = TOWN_TYPE,
    all_months: bool = False,
    period: Period | None = None,
) -> DataFrame:
    """Town listings by month of the year: publications and removals with mean price per m² and area.

    The removal day is the publication day plus the time on market rounded
    to whole days (half to even). Each listing yields a publication row and,
    if removed, a removal row, which one aggregate keyed by month counts. By
    default a month is reported only if some listing was published and
    removed in it; ``all_months=True`` reports every month with activity.
    """
    rows = _town_listings(ads, flats, types, bounds, town_type, period)
    pub_month = F.month("first_day_exposition")
    removal_day = F.date_add(
        F.col("first_day_exposition"), round_half_even(F.col("days_exposition")).cast("int")
    )
    rem_month = F.when(F.col("days_exposition").isNotNull(), F.month(removal_day))
    base = rows.select(
        pub_month.alias("pm"), rem_month.alias("rm"), price_per_m2().alias("ppm"), F.col("total_area").alias("area")
    )
    events = base.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("p").alias("role"),
                    F.col("pm").alias("month"),
                    (F.col("pm") == F.col("rm")).alias("same"),
                    "ppm",
                    "area",
                ),
                F.struct(F.lit("r").alias("role"), F.col("rm").alias("month"), F.lit(False).alias("same"), "ppm", "area"),
            )
        ).alias("e")
    ).select("e.*").where(F.col("month").isNotNull())
    is_pub = F.col("role") == "p"
    is_rem = F.col("role") == "r"
    agg = events.groupBy("month").agg(
        F.count_if(is_pub).alias("published"),
        F.count_if(is_rem).alias("removed"),
        F.avg(F.when(is_pub, F.col("ppm"))).alias("ppm_p"),
        F.avg(F.when(is_pub, F.col("area"))).alias("area_p"),
        F.avg(F.when(is_rem, F.col("ppm"))).alias("ppm_r"),
        F.avg(F.when(is_rem, F.col("area"))).alias("area_r"),
        F.max(F.coalesce(F.col("same"), F.lit(False)).cast("int")).alias("same"),
    )
    if not all_months:
        agg = agg.where(F.col("same") == 1)
    return agg.select(
        F.col("month").cast("int").alias("month"),
        F.col("published").cast("bigint").alias("published"),
        F.col("removed").cast("bigint").alias("removed"),
        round_half_up("ppm_p", 2).alias("avg_price_m2_published"),
        round_half_up("area_p", 2).alias("avg_area_published"),
        round_half_up("ppm_r", 2).alias("avg_price_m2_removed"),
        round_half_up("area_r", 2).alias("avg_area_removed"),
    )


def top_localities(
    ads: DataFrame,
    flats: DataFrame,
    cities: DataFrame,
    bounds: TrimBounds | None = None,
    k: int = 15,
    metro_name: str = METRO_CITY_NAME,
    period: Period | None = None,
) -> DataFrame:
    """The ``k`` settlements outside the metro city with the most listings.

    Every settlement type counts; settlements are grouped by name, so two ids
    sharing a name form one group. Per name: listings, removed listings and
    their share, mean area, price per m² and days listed.
    """
    lookup = cities.select("city_id", "city")
    rows = (
        clean_flats(flats, bounds)
        .join(lookup, "city_id")
        .where(F.col("city") != metro_name)
        .join(published_in(ads, period), "id")
    )
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("days_exposition").alias("removed"),
        F.avg("total_area").alias("area"),
        F.avg(price_per_m2()).alias("ppm"),
        F.avg("days_exposition").alias("days"),
    )
    out = agg.select(
        "city",
        F.col("listings").cast("bigint").alias("listings"),
        F.col("removed").cast("bigint").alias("removed"),
        round_half_up(safe_ratio("removed", "listings"), 2).alias("removed_share"),
        round_half_up("area", 2).alias("avg_total_area"),
        round_half_up("ppm", 2).alias("avg_price_m2"),
        round_half_up("days", 2).alias("avg_days_listed"),
    )
    return out.orderBy(F.desc("listings"), F.asc("city")).limit(k)


def listing_report(
    ads: DataFrame,
    flats: DataFrame,
    types: DataFrame,
    cities: DataFrame,
    period: Period | None = None,
) -> dict[str, DataFrame]:
    """Liquidity, seasonality and top localities over one shared set of trim bounds.

    The exact bounds are computed once (a few passes over ``flats``) and
    enter each analysis as literals, instead of once per analysis.
    """
    bounds = trim_bounds(flats)
    return {
        "liquidity_segments": liquidity_segments(ads, flats, types, bounds, period=period),
        "listing_seasonality": listing_seasonality(ads, flats, types, bounds, period=period),
        "top_localities": top_localities(ads, flats, cities, bounds, period=period),
    }


#: The complete calendar years of the listing archive.
STUDY_WINDOW = (dt.date(2022, 1, 1), dt.date(2024, 12, 31))


def stacked_report(report: dict[str, DataFrame]) -> DataFrame:
    """The results of :func:`listing_report` below each other, told apart by ``analysis``.

    Columns that a result lacks are NULL.
    """
    names = {"liquidity_segments": "liquidity", "listing_seasonality": "seasonality", "top_localities": "localities"}
    parts = [part.select(F.lit(names[name]).alias("analysis"), "*") for name, part in report.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    keys = ["analysis", "region", "bucket", "month", "city"]
    return stacked.select(*keys, *(c for c in stacked.columns if c not in keys))


def time_on_market_curve(
    ads: DataFrame,
    flats: DataFrame,
    types: DataFrame,
    bounds: TrimBounds | None = None,
    town_type: str = TOWN_TYPE,
    metro_id: str = METRO_CITY_ID,
) -> DataFrame:
    """Per region, the share of town listings still on the market after each number of days.

    Statistics of removed listings alone make selling look faster than it is, as slow sellers
    are still open. Here an open listing counts up to the latest publication day of the
    archive, when it was last known to be on the market.
    """
    last_day = F.lit(ads.agg(F.max("first_day_exposition")).first()[0])
    removed = F.col("days_exposition").isNotNull()
    days = F.coalesce("days_exposition", F.date_diff(last_day, "first_day_exposition").cast("double"))
    rows = _town_listings(ads, flats, types, bounds, town_type).select(
        region_of("city_id", metro_id).alias("region"), days.alias("days"), removed.alias("removed")
    )
    known = rows.where((F.col("days") >= 0) & ~F.isnan("days"))
    return survival_curve(known, "days", F.col("removed"), ["region"]).withColumnRenamed("ended", "removed")


def listing_date_range(ads: DataFrame) -> DataFrame:
    """First and last publication date over all listings."""
    return ads.agg(
        F.min("first_day_exposition").alias("first_publication"),
        F.max("first_day_exposition").alias("last_publication"),
    )


def settlement_structure(flats: DataFrame, types: DataFrame) -> DataFrame:
    """Per settlement type: distinct settlements with listings, and listings."""
    lookup = types.select("type_id", "type")
    return (
        flats.join(lookup, "type_id")
        .groupBy("type")
        .agg(
            F.count_distinct("city_id").cast("bigint").alias("settlements"),
            F.count(F.lit(1)).cast("bigint").alias("listings"),
        )
    )


_STATS_FIELDS = [
    StructField("n", LongType()),
    StructField("mean", DoubleType()),
    StructField("std", DoubleType()),
    StructField("min", DoubleType()),
    StructField("p25", DoubleType()),
    StructField("p50", DoubleType()),
    StructField("p75", DoubleType()),
    StructField("max", DoubleType()),
]


def _stats_row(d: dict) -> tuple:
    return (d["count"], d["mean"], d["std"], d["min"], d["p25"], d["p50"], d["p75"], d["max"])


def exposure_stats(ads: DataFrame) -> DataFrame:
    """Summary statistics of days on market, and the share of listings already removed."""
    d = describe_values(ads, ["days_exposition"])[0]
    share = d["count"] / d["rows"] if d["rows"] else None
    schema = StructType(_STATS_FIELDS + [StructField("removed_share", DoubleType())])
    return ads.sparkSession.createDataFrame([_stats_row(d) + (share,)], schema)


def region_split(flats: DataFrame, metro_id: str = METRO_CITY_ID) -> DataFrame:
    """Flats in the metro city against the province (and unknown cities), with shares."""
    agg = flats.groupBy(region_of("city_id", metro_id).alias("region")).agg(
        F.count(F.lit(1)).cast("bigint").alias("listings")
    )
    return share_of_total(agg, "listings", "listing_share")


def price_per_area_stats(ads: DataFrame, flats: DataFrame) -> DataFrame:
    """Summary statistics of price per m² over all listings that have a flat."""
    values = ads.join(flats.select("id", "total_area"), "id").select(price_per_m2().alias("price_per_m2"))
    d = describe_values(values, ["price_per_m2"])[0]
    return ads.sparkSession.createDataFrame([_stats_row(d)], StructType(_STATS_FIELDS))


_PROFILE_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("min_value", DoubleType()),
        StructField("p01", DoubleType()),
        StructField("p99", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("nulls", LongType()),
    ]
)

PROFILED_COLUMNS = ["total_area", "rooms", "balcony", "ceiling_height"]


def listing_outlier_profile(flats: DataFrame) -> DataFrame:
    """Extremes, discrete 1st and 99th percentiles and NULL count of the trimmed columns."""
    requests = [(c, p) for c in PROFILED_COLUMNS for p in (LOWER_SHARE, UPPER_SHARE)]
    s = exact_percentiles(flats, requests, "discrete")
    nulls = flats.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED_COLUMNS]).first()
    rows = [
        (
            c,
            s[c].minimum,
            s[c].percentiles[LOWER_SHARE],
            s[c].percentiles[UPPER_SHARE],
            s[c].maximum,
            int(nulls[c]),
        )
        for c in PROFILED_COLUMNS
    ]
    return flats.sparkSession.createDataFrame(rows, _PROFILE_SCHEMA)


def open_listing_valuation(
    ads: DataFrame, flats: DataFrame, bounds: TrimBounds | None = None, area_range: int = COMPARABLE_AREA_RANGE
) -> DataFrame:
    """Flats still on the market, valued by the median price per m² of comparable flats already removed.

    Comparable flats have the same city, type and number of rooms, and an area within ``area_range``
    whole m². A positive ``price_gap`` means that a flat is offered above its estimate. Listings
    without comparables stay, with NULL in place of the estimate.

    Open listings of the same kind and whole area share their comparables, so each removed listing
    goes to the few areas around its own, and the median is worked out once for each kind and area.
    """
    def positive(column: str) -> Column:
        return (F.col(column) > 0) & ~F.isnan(column)

    kind = ["city_id", "type_id", "rooms", "area"]
    listed = (
        clean_flats(flats, bounds)
        .join(ads, "id")
        .where(positive("total_area") & positive("last_price"))
        .withColumn("area", F.floor("total_area"))
    )
    still_open = listed.where(F.col("days_exposition").isNull()).select("id", *kind, "total_area", "last_price")
    areas_around = F.explode(F.sequence(F.col("area") - area_range, F.col("area") + area_range))
    comparable = (
        listed.where(F.col("days_exposition").isNotNull())
        .select(*kind[:3], areas_around.alias("area"), price_per_m2().alias("price_m2"))
        .join(still_open.select(*kind).distinct(), kind, "left_semi")
    )
    medians = grouped_discrete_percentile(comparable, kind, "price_m2", 0.5)
    estimate = F.col("value") * F.col("total_area")
    return still_open.join(medians, kind, "left").select(
        "id",
        F.coalesce("n", F.lit(0)).cast("long").alias("comparables"),
        F.col("value").alias("median_price_m2"),
        estimate.alias("estimated_price"),
        "last_price",
        (F.col("last_price") / estimate - 1).alias("price_gap"),
    )


# -- the same results in SQL, for checking with DuckDB, over tables flats, advertisement, city and settlement_type ---


def _pdisc(column: str, p: str) -> str:
    return f"quantile_disc({column}, {p})"


_BOUNDS_SQL = f"""
    SELECT {_pdisc('total_area', '0.99')} AS area_p99,
           CAST({_pdisc('rooms', '0.99')} AS INTEGER) AS rooms_p99,
           {_pdisc('balcony', '0.99')} AS balcony_p99,
           {_pdisc('ceiling_height', '0.99')} AS ceiling_p99,
           {_pdisc('ceiling_height', '0.01')} AS ceiling_p01
    FROM flats
"""

FLAT_TRIM_BOUNDS_SQL = _BOUNDS_SQL

CLEAN_FLATS_SQL = f"""
SELECT f.*
FROM flats f, ({_BOUNDS_SQL}) b
WHERE f.total_area < b.area_p99
  AND (f.rooms < b.rooms_p99 OR f.rooms IS NULL)
  AND (f.balcony < b.balcony_p99 OR f.balcony IS NULL)
  AND ((f.ceiling_height < b.ceiling_p99 AND f.ceiling_height > b.ceiling_p01) OR f.ceiling_height IS NULL)
"""

_PPM_SQL = "CASE WHEN total_area = 0 THEN NULL ELSE last_price / total_area END"



def _half_up(x: str) -> str:
    """``x`` to 2 places, ties away from zero; a value beside a tie counts as one."""
    return f"round(round(({x}) * 100, 6)) / 100"


LIQUIDITY_SEGMENTS_SQL = f"""
WITH j AS (
    SELECT CASE WHEN c.city_id IS NULL THEN NULL WHEN c.city_id = 'Q7NR' THEN 'metro' ELSE 'province' END AS region,
           CASE WHEN a.days_exposition BETWEEN 1 AND 30 THEN 'month'
                WHEN a.days_exposition BETWEEN 31 AND 90 THEN 'quarter'
                WHEN a.days_exposition BETWEEN 91 AND 180 THEN 'half_year'
                ELSE 'over_half_year' END AS bucket,
           a.last_price, c.total_area, c.ceiling_height, c.rooms, c.balcony, c.floor
    FROM ({CLEAN_FLATS_SQL}) c
    JOIN advertisement a ON c.id = a.id
    JOIN settlement_type t ON c.type_id = t.type_id
    WHERE t.type = 'город' AND a.days_exposition IS NOT NULL
)
SELECT region, bucket, count(*) AS listings,
       round(count(*) / sum(count(*)) OVER () * 100) / 100 AS listing_share,
       {_half_up(f"avg({_PPM_SQL})")} AS avg_price_m2,
       {_half_up("avg(total_area)")} AS avg_total_area,
       {_half_up("avg(ceiling_height)")} AS avg_ceiling_height,
       CAST(quantile_disc(rooms, 0.5) AS INTEGER) AS med_rooms,
       CAST(quantile_disc(balcony, 0.5) AS DOUBLE) AS med_balcony,
       CAST(quantile_disc(floor, 0.5) AS INTEGER) AS med_floor
FROM j
GROUP BY region, bucket
"""

LISTING_SEASONALITY_SQL = f"""
WITH m AS (
    SELECT month(a.first_day_exposition) AS pm,
           CASE WHEN a.days_exposition IS NOT NULL
                THEN month(a.first_day_exposition + CAST(round_even(a.days_exposition, 0) AS INTEGER)) END AS rm,
           CASE WHEN c.total_area = 0 THEN NULL ELSE a.last_price / c.total_area END AS ppm,
           c.total_area AS area
    FROM ({CLEAN_FLATS_SQL}) c
    JOIN advertisement a ON c.id = a.id
    JOIN settlement_type t ON c.type_id = t.type_id
    WHERE t.type = 'город'
), pub AS (
    SELECT pm AS month, count(*) AS published, avg(ppm) AS ppm_p, avg(area) AS area_p,
           bool_or(coalesce(pm = rm, false)) AS same
    FROM m GROUP BY pm
), rem AS (
    SELECT rm AS month, count(*) AS removed, avg(ppm) AS ppm_r, avg(area) AS area_r
    FROM m WHERE rm IS NOT NULL GROUP BY rm
)
SELECT CAST(pub.month AS INTEGER) AS month, pub.published, rem.removed,
       {_half_up("ppm_p")} AS avg_price_m2_published,
       {_half_up("area_p")} AS avg_area_published,
       {_half_up("ppm_r")} AS avg_price_m2_removed,
       {_half_up("area_r")} AS avg_area_removed
FROM pub JOIN rem ON pub.month = rem.month
WHERE pub.same
"""

TOP_LOCALITIES_SQL = f"""
SELECT ci.city, count(*) AS listings, count(a.days_exposition) AS removed,
       round(count(a.days_exposition) / count(*) * 100) / 100 AS removed_share,
       {_half_up("avg(c.total_area)")} AS avg_total_area,
       {_half_up("avg(CASE WHEN c.total_area = 0 THEN NULL ELSE a.last_price / c.total_area END)")}
           AS avg_price_m2,
       {_half_up("avg(a.days_exposition)")} AS avg_days_listed
FROM ({CLEAN_FLATS_SQL}) c
JOIN city ci ON c.city_id = ci.city_id
JOIN advertisement a ON c.id = a.id
WHERE ci.city <> 'Северогорск'
GROUP BY ci.city
ORDER BY listings DESC, ci.city ASC
LIMIT 15
"""

LISTING_DATE_RANGE_SQL = """
SELECT min(first_day_exposition) AS first_publication, max(first_day_exposition) AS last_publication
FROM advertisement
"""

SETTLEMENT_STRUCTURE_SQL = """
SELECT t.type, count(DISTINCT f.city_id) AS settlements, count(*) AS listings
FROM flats f JOIN settlement_type t ON f.type_id = t.type_id
GROUP BY t.type
"""

EXPOSURE_STATS_SQL = """
SELECT count(days_exposition) AS n, avg(days_exposition) AS mean, stddev_samp(days_exposition) AS std,
       min(days_exposition) AS min,
       quantile_cont(days_exposition, 0.25) AS p25, quantile_cont(days_exposition, 0.5) AS p50,
       quantile_cont(days_exposition, 0.75) AS p75, max(days_exposition) AS max,
       count(days_exposition) / count(*) AS removed_share
FROM advertisement
"""

REGION_SPLIT_SQL = """
SELECT region, count(*) AS listings, count(*) / sum(count(*)) OVER () AS listing_share
FROM (SELECT CASE WHEN city_id IS NULL THEN NULL WHEN city_id = 'Q7NR' THEN 'metro' ELSE 'province' END AS region
      FROM flats)
GROUP BY region
"""

PRICE_PER_AREA_STATS_SQL = """
WITH v AS (
    SELECT CASE WHEN f.total_area = 0 THEN NULL ELSE a.last_price / f.total_area END AS x
    FROM advertisement a JOIN flats f ON a.id = f.id
)
SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v WHERE x IS NOT NULL
"""

LISTING_OUTLIER_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value,
           CAST(quantile_disc({c}, 0.01) AS DOUBLE) AS p01, CAST(quantile_disc({c}, 0.99) AS DOUBLE) AS p99,
           CAST(max({c}) AS DOUBLE) AS max_value, count(*) FILTER (WHERE {c} IS NULL) AS nulls
    FROM flats"""
    for c in PROFILED_COLUMNS
)


# -- jobs over a folder of input tables ------------------------------------------------------------


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def flat_trim_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_trim_bounds(read_table(spark, data_dir, "flats"))


def flat_trim_bounds_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_trim_bounds_approx(read_table(spark, data_dir, "flats"))


def clean_flats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flats(read_table(spark, data_dir, "flats"))


def liquidity_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ads, flats, types = _read(spark, data_dir, "advertisement", "flats", "settlement_type")
    return liquidity_segments(ads, flats, types)


def listing_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ads, flats, types = _read(spark, data_dir, "advertisement", "flats", "settlement_type")
    return listing_seasonality(ads, flats, types)


def top_localities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ads, flats, cities = _read(spark, data_dir, "advertisement", "flats", "city")
    return top_localities(ads, flats, cities)


def listing_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_date_range(read_table(spark, data_dir, "advertisement"))


def settlement_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flats, types = _read(spark, data_dir, "flats", "settlement_type")
    return settlement_structure(flats, types)


def exposure_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_stats(read_table(spark, data_dir, "advertisement"))


def region_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_split(read_table(spark, data_dir, "flats"))


def price_per_area_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ads, flats = _read(spark, data_dir, "advertisement", "flats")
    return price_per_area_stats(ads, flats)


def listing_outlier_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_outlier_profile(read_table(spark, data_dir, "flats"))


def time_on_market_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ads, flats, types = (read_table(spark, data_dir, t) for t in ("advertisement", "flats", "settlement_type"))
    return time_on_market_curve(ads, flats, types)


def open_listing_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_listing_valuation(*(read_table(spark, data_dir, t) for t in ("advertisement", "flats")))


def listing_period_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity, seasonality and localities over listings published in the study window."""
    tables = (read_table(spark, data_dir, t) for t in ("advertisement", "flats", "settlement_type", "city"))
    return stacked_report(listing_report(*tables, period=STUDY_WINDOW))


_KEPT_FLATS_SQL = """
    SELECT * FROM flats, (
        SELECT quantile_disc(total_area, 0.99) AS area, quantile_disc(rooms, 0.99) AS most_rooms,
               quantile_disc(balcony, 0.99) AS balconies, quantile_disc(ceiling_height, 0.99) AS high,
               quantile_disc(ceiling_height, 0.01) AS low
        FROM flats
    )
    WHERE total_area < area AND (rooms < most_rooms OR rooms IS NULL) AND (balcony < balconies OR balcony IS NULL)
      AND (ceiling_height < high AND ceiling_height > low OR ceiling_height IS NULL)
"""

TIME_ON_MARKET_CURVE_SQL = f"""
WITH kept AS ({_KEPT_FLATS_SQL}), listings AS (
    SELECT CASE WHEN city_id IS NOT NULL THEN if(city_id = '{METRO_CITY_ID}', 'metro', 'province') END AS region,
           days_exposition IS NOT NULL AS removed,
           coalesce(days_exposition, date_diff('day', first_day_exposition, (SELECT max(first_day_exposition) FROM advertisement))) AS days
    FROM kept JOIN advertisement USING (id) JOIN settlement_type USING (type_id)
    WHERE type = '{TOWN_TYPE}'
), counted AS (
    SELECT region, days, count(*) FILTER (removed) AS removed, sum(count(*)) OVER (PARTITION BY region ORDER BY days DESC) AS at_risk
    FROM listings WHERE days >= 0 AND NOT isnan(days) GROUP BY region, days
)
SELECT region, days, at_risk::BIGINT AS at_risk, removed,
       CASE WHEN min(at_risk - removed) OVER longer = 0 THEN 0
            ELSE exp(sum(ln(CASE WHEN at_risk > removed THEN 1 - removed / at_risk ELSE 1 END)) OVER longer) END AS share_left
FROM counted WHERE removed > 0
WINDOW longer AS (PARTITION BY region ORDER BY days)
"""

OPEN_LISTING_VALUATION_SQL = f"""
WITH listed AS (
    SELECT k.id, city_id, type_id, rooms, total_area, last_price, days_exposition, floor(total_area) AS area
    FROM ({_KEPT_FLATS_SQL}) k JOIN advertisement a ON a.id = k.id
    WHERE total_area > 0 AND last_price > 0 AND NOT isnan(total_area) AND NOT isnan(last_price)
), ranked AS (
    SELECT o.id, r.last_price / r.total_area AS price_m2, count(*) OVER (PARTITION BY o.id) AS n,
           row_number() OVER (PARTITION BY o.id ORDER BY r.last_price / r.total_area) AS place
    FROM listed o JOIN listed r USING (city_id, type_id, rooms)
    WHERE o.days_exposition IS NULL AND r.days_exposition IS NOT NULL AND abs(o.area - r.area) <= {COMPARABLE_AREA_RANGE}
)
SELECT id, coalesce(n, 0) AS comparables, price_m2 AS median_price_m2, price_m2 * total_area AS estimated_price, last_price,
       last_price / (price_m2 * total_area) - 1 AS price_gap
FROM listed LEFT JOIN (SELECT * FROM ranked WHERE place = (n + 1) // 2) USING (id)
WHERE days_exposition IS NULL
"""
