"""Reading and listening service: what people consume, where, and on which app.

Inputs are the usage log (one row per user, edition, platform, place and
day) and the catalogue (one row per edition). The app's platforms are named
``'<app> iOS'``, ``'<app> Android'`` and ``'<app> Web'`` in mixed case, plus
partner and TV apps. Four platform filters are used, all ignoring case:

* *mobile*: the platform contains ``'<app> ios'`` or ``'<app> android'``;
* *app*: the platform contains the app name (web included);
* *any-mobile*: the platform contains ``'ios'`` or ``'android'``;
* *exact*: the platform equals ``'<app> android'`` or ``'<app> ios'``.

Scale notes. The log is the largest table and one best-selling edition can
hold a large share of its rows.

* The log is read once and grouped before anything else, so the hot edition
  collapses to a few rows per partition before a shuffle or a join.
* Platform and place tests ignore case, and lower-casing Cyrillic text row
  by row is costly. They run on the grouped rows where those are few, and on
  the log where it is grouped by user.
* The catalogue is joined plainly: adaptive execution broadcasts it when it
  is small and splits skewed partitions when it is not.
* Sums of hours may lie a hair beside a rounding tie; the rounding helpers
  and comparisons allow for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions.columns import (
    array_has,
    array_len,
    contains_ci,
    equals_ci,
    is_weekend,
    round_half_even,
    safe_ratio,
)
from spark_insights.sources.io import replace_table, table_location
from spark_insights.sources.tables import read_table

#: Name of the service's own app as it appears in platform names.
APP_NAME = "Листок"
#: Main country of the service.
MAIN_COUNTRY = "Северия"
#: Marker of federal-district rows among places.
DISTRICT_MARKER = "федеральный округ"
#: Catalogue tag for magic and the general fiction tag.
MAGIC_TAG = "Магия"
FICTION_TAG = "Художественная литература"
#: Word searched in titles by the tag audit.
MAGIC_WORD = "магия"
#: Content types counted as text and as audio.
TEXT_TYPE = "Book"
AUDIO_TYPE = "Audiobook"
#: Share of hours that makes a user a listener or a reader.
PREFERENCE_THRESHOLD = 0.7

USER_LABELS_TABLE = "user_preference_labels"


def mobile_platform(c: str | Column = "usage_platform_ru", app: str = APP_NAME) -> Column:
    """Platform contains ``'<app> ios'`` or ``'<app> android'``, ignoring case."""
    return contains_ci(c, f"{app} ios") | contains_ci(c, f"{app} android")


def app_platform(c: str | Column = "usage_platform_ru", app: str = APP_NAME) -> Column:
    """Platform contains the app name, ignoring case (web included)."""
    return contains_ci(c, app)


def any_mobile_platform(c: str | Column = "usage_platform_ru") -> Column:
    """Platform contains ``'ios'`` or ``'android'``, ignoring case."""
    return contains_ci(c, "ios") | contains_ci(c, "android")


def exact_mobile_platform(c: str | Column = "usage_platform_ru", app: str = APP_NAME) -> Column:
    """Platform equals ``'<app> android'`` or ``'<app> ios'``, ignoring case."""
    return equals_ci(c, [f"{app} android", f"{app} ios"])


def _of_groups(test: Column) -> Column:
    """``test`` for groups of log rows that are counted in ``n``.

    A bare test of a grouping column moves below the grouping, where lower-casing would run on
    every log row. This one refers to the count as well and stays above it.
    """
    return F.when(F.col("n") > 0, test)


def _catalogue(books: DataFrame, types: list[str], *columns: str) -> DataFrame:
    return books.where(F.col("main_content_type").isin(types)).select("main_content_id", *columns)


def top_cities_by_hours(
    log: DataFrame, country: str = MAIN_COUNTRY, k: int = 20, district_marker: str = DISTRICT_MARKER
) -> DataFrame:
    """Top ``k`` places of ``country`` by mobile-app hours, with iOS and Android hours.

    Federal-district rows and rows without a place are left out. Hours are
    rounded half to even to whole hours; the ranking uses the rounded total,
    ties going to the smaller place name.
    """
    per_platform = (
        log.where((F.col("usage_country_name") == F.lit(country)) & F.col("usage_geo_id_name").isNotNull())
        .groupBy(F.col("usage_geo_id_name").alias("place"), "usage_platform_ru")
        .agg(F.sum("hours").alias("hours"), F.count("*").alias("n"))
        .where(_of_groups(mobile_platform() & ~contains_ci("place", district_marker)))
    )

    def hours_on(system: str) -> Column:
        return round_half_even(F.sum(F.when(contains_ci("usage_platform_ru", system), F.col("hours")).otherwise(0.0)))

    agg = per_platform.groupBy("place").agg(
        round_half_even(F.sum("hours")).alias("total_hours"),
        hours_on("ios").alias("ios_hours"),
        hours_on("android").alias("android_hours"),
    )
    return agg.orderBy(F.desc("total_hours"), F.asc("place")).limit(k)


def top_dual_format_titles(log: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` titles consumed on mobile both as text and as audio.

    Titles are grouped by name and author (not by edition), so every edition
    of a title counts. Returns total hours and mean hours per log row for
    each format, rounded half to even to 2 places.
    """
    per_edition = (
        log.groupBy("main_content_id", "usage_platform_ru")
        .agg(F.sum("hours").alias("h"), F.count("*").alias("n"))
        .where(_of_groups(mobile_platform()))
    )
    cat = _catalogue(books, [TEXT_TYPE, AUDIO_TYPE], "main_content_name", "main_author_name", "main_content_type")
    joined = per_edition.join(cat, "main_content_id")
    is_text = F.col("main_content_type") == TEXT_TYPE
    is_audio = F.col("main_content_type") == AUDIO_TYPE
    agg = joined.groupBy("main_content_name", "main_author_name").agg(
        F.sum("h").alias("total"),
        F.sum(F.when(is_text, F.col("h"))).alias("text_h"),
        F.sum(F.when(is_text, F.col("n"))).alias("text_n"),
        F.sum(F.when(is_audio, F.col("h"))).alias("audio_h"),
        F.sum(F.when(is_audio, F.col("n"))).alias("audio_n"),
    )
    both = agg.where((F.col("text_n") > 0) & (F.col("audio_n") > 0)).select(
        "main_content_name",
        "main_author_name",
        round_half_even("total", 2).alias("total_hours"),
        round_half_even(F.col("text_h") / F.col("text_n"), 2).alias("avg_read_hours"),
        round_half_even(F.col("audio_h") / F.col("audio_n"), 2).alias("avg_listen_hours"),
    )
    return both.orderBy(
        F.desc("total_hours"), F.asc_nulls_last("main_content_name"), F.asc_nulls_last("main_author_name")
    ).limit(k)


def top_authors(log: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` authors with audiobook use in the app (web included).

    Per author: total hours, distinct text editions read, and mean hours of
    audiobook rows on iOS or Android. Rounded half to even to 2 places.
    """
    per_edition = (
        log.groupBy("main_content_id", "usage_platform_ru")
        .agg(F.sum("hours").alias("h"), F.count("*").alias("n"))
        .where(_of_groups(app_platform()))
    )
    cat = _catalogue(books, [TEXT_TYPE, AUDIO_TYPE], "main_author_name", "main_content_type")
    joined = per_edition.join(cat, "main_content_id")
    is_text = F.col("main_content_type") == TEXT_TYPE
    is_audio = F.col("main_content_type") == AUDIO_TYPE
    agg = joined.groupBy("main_author_name").agg(
        F.sum("h").alias("total"),
        F.count_distinct(F.when(is_text, F.col("main_content_id"))).alias("text_books"),
        F.sum(F.when(is_audio, F.col("n"))).alias("audio_n"),
        F.sum(F.when(is_audio & any_mobile_platform(), F.col("h"))).alias("audio_mob_h"),
        F.sum(F.when(is_audio & any_mobile_platform(), F.col("n"))).alias("audio_mob_n"),
    )
    out = agg.where(F.col("audio_n") > 0).select(
        "main_author_name",
        round_half_even("total", 2).alias("total_hours"),
        F.col("text_books").cast("bigint").alias("text_books"),
        round_half_even(safe_ratio("audio_mob_h", "audio_mob_n"), 2).alias("avg_mobile_audio_hours"),
    )
    return out.orderBy(F.desc("total_hours"), F.asc_nulls_last("main_author_name")).limit(k)


def audiobook_candidates(log: DataFrame, books: DataFrame) -> DataFrame:
    """Titles read as text on mobile that have no audiobook edition, to choose what to record next.

    A title is a name and author; a missing author is a value of its own. Per title: hours read,
    readers, and how many of the readers also listen to other titles on mobile. An audio edition
    rules a title out whether or not anybody used it.
    """
    is_text, is_audio = F.col("main_content_type") == TEXT_TYPE, F.col("main_content_type") == AUDIO_TYPE
    title = ["main_content_name", "main_author_name"]
    recorded = F.max(is_audio).over(Window.partitionBy(*title))
    cat = _catalogue(books, [TEXT_TYPE, AUDIO_TYPE], "main_content_type", *title).withColumn("recorded", recorded)
    used = log.where((F.col("hours") > 0) & mobile_platform()).groupBy("main_content_id", "puid").agg(F.sum("hours").alias("h"))
    listens = F.max(is_audio).over(Window.partitionBy("puid"))
    read = used.join(cat, "main_content_id").withColumn("listens", listens).where(is_text & ~F.col("recorded"))
    per_reader = read.groupBy(*title, "puid").agg(F.sum("h").alias("h"), F.max("listens").alias("listens"))
    return per_reader.groupBy(*title).agg(
        F.sum("h").alias("text_hours"), F.count("*").alias("readers"), F.count_if("listens").alias("listeners")
    )


def user_preference_labels(
    log: DataFrame,
    books: DataFrame,
    threshold: float = PREFERENCE_THRESHOLD,
) -> DataFrame:
    """Per mobile user: main platform, text and audio hours, and preference segment.

    The top platform has the most hours over all content types (ties to the
    larger platform name). Text and audio hours are summed over the user's
    mobile platforms; an empty sum is 0, so single-format users keep their
    segment. Users without any text or audio hours drop out. Segment:
    ``listener`` when audio is at least ``threshold`` of text + audio, else
    ``reader`` when text is, else ``both``.
    """
    is_text = F.col("main_content_type") == TEXT_TYPE
    is_audio = F.col("main_content_type") == AUDIO_TYPE
    hours = F.col("hours")
    per_platform = (
        log.join(books.select("main_content_id", "main_content_type"), "main_content_id")
        .groupBy("puid", "usage_platform_ru")
        .agg(
            F.sum(hours).alias("platform_hours"),
            F.sum(F.when(is_text, hours).otherwise(0.0)).alias("text_hours"),
            F.sum(F.when(is_audio, hours).otherwise(0.0)).alias("audio_hours"),
            F.count("*").alias("n"),
        )
        .where(_of_groups(mobile_platform()))
    )
    user = Window.partitionBy("puid")
    # sums of equal hours may differ by a hair, which must not decide a tie
    most_used = user.orderBy(F.round("platform_hours", 6).desc(), F.desc("usage_platform_ru"))
    per_user = per_platform.select(
        "puid",
        F.col("usage_platform_ru").alias("top_platform"),
        F.sum("text_hours").over(user).alias("text_hours"),
        F.sum("audio_hours").over(user).alias("audio_hours"),
        F.row_number().over(most_used).alias("place"),
    ).where("place = 1")
    total = F.col("text_hours") + F.col("audio_hours")
    thr = F.lit(float(threshold))
    return per_user.where(total > 0).select(
        "puid",
        "top_platform",
        F.when(contains_ci("top_platform", "android"), F.lit("Android"))
        .when(contains_ci("top_platform", "ios"), F.lit("iOS"))
        .otherwise(F.lit("other"))
        .alias("main_platform"),
        "text_hours",
        "audio_hours",
        F.when(F.round("audio_hours", 6) >= F.round(thr * total, 6), F.lit("listener"))
        .when(F.round("text_hours", 6) >= F.round(thr * total, 6), F.lit("reader"))
        .otherwise(F.lit("both"))
        .alias("segment"),
    )


def preference_segments(labels: DataFrame) -> DataFrame:
    """Number of users per main platform and preference segment."""
    return labels.groupBy("main_platform", "segment").agg(F.count(F.lit(1)).alias("users"))


def weekend_vs_weekday(log: DataFrame, books: DataFrame) -> DataFrame:
    """Per format, mean daily app hours on weekend days and on working days.

    Daily totals per format are averaged over the days that have rows of that
    format; rounded half to even to whole hours, NULL without such days.
    """
    per_day = (
        log.groupBy("main_content_id", "msk_business_dt_str", "usage_platform_ru")
        .agg(F.sum("hours").alias("h"), F.count("*").alias("n"))
        .where(_of_groups(app_platform()))
    )
    cat = _catalogue(books, [TEXT_TYPE, AUDIO_TYPE], "main_content_type")
    daily = (
        per_day.join(cat, "main_content_id")
        .groupBy("main_content_type", F.col("msk_business_dt_str").cast("date").alias("day"))
        .agg(F.sum("h").alias("h"))
    )
    weekend = is_weekend("day")

    def mean_daily(cond: Column) -> Column:
        return round_half_even(F.avg(F.when(cond, F.col("h"))))

    return daily.groupBy("main_content_type").agg(
        mean_daily(weekend).alias("avg_weekend_hours"),
        mean_daily(~weekend).alias("avg_work_hours"),
    )


def numeric_version_key(c: str | Column = "app_version") -> Column:
    """A version's dot-separated parts as integers, so ``'5.10'`` sorts above ``'5.9'``.

    A part that is not a number becomes NULL, which sorts first.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(col, r"\."), lambda part: part.try_cast("int"))


def _adoption_pct() -> Column:
    return round_half_even(F.lit(100.0) * F.col("at_max") / F.col("users"), 2).alias("adoption_pct")


def _version_adoption(log: DataFrame, order: list[Column]) -> DataFrame:
    """Adoption of the newest latest version per platform, versions ranked by ``order``.

    Most users have many rows. Ranked straight from the log, each task passes on one row per user
    and platform, so the platform is tested first.
    """
    newest = [c.desc() for c in order]
    last = Window.partitionBy("puid", "platform").orderBy(F.desc("msk_business_dt_str"), *newest)
    per_version = (
        log.where(F.col("app_version").isNotNull() & mobile_platform())
        .withColumnRenamed("usage_platform_ru", "platform")
        .withColumn("place", F.row_number().over(last))
        .where("place = 1")
        .groupBy("platform", "app_version")
        .agg(F.count("*").alias("at_max"))
    )
    platform = Window.partitionBy("platform")
    return (
        per_version.withColumn("users", F.sum("at_max").over(platform))
        .withColumn("place", F.row_number().over(platform.orderBy(*newest)))
        .where("place = 1")
        .select("platform", F.col("app_version").alias("max_version"), _adoption_pct())
    )


def latest_version_adoption(log: DataFrame) -> DataFrame:
    """Per mobile platform, percent of users on the newest of the users' latest versions.

    A user's latest version is the version on their latest day (the largest
    text if that day has several). Versions compare as text, so ``'5.9'``
    ranks above ``'5.12'``.
    """
    return _version_adoption(log, [F.col("app_version")])


def latest_version_adoption_numeric(log: DataFrame) -> DataFrame:
    """:func:`latest_version_adoption` with versions compared as numbers part by part.

    Equal numeric versions written differently fall back to text order.
    """
    return _version_adoption(log, [numeric_version_key(), F.col("app_version")])


def update_rate(log: DataFrame) -> DataFrame:
    """Per mobile platform, mean over users of (distinct versions seen - 1), rounded to 2 places."""
    per_user = (
        log.where(F.col("app_version").isNotNull())
        .groupBy(F.col("usage_platform_ru").alias("platform"), "puid")
        .agg((F.count_distinct("app_version") - 1).alias("updates"), F.count("*").alias("n"))
        .where(_of_groups(mobile_platform("platform")))
    )
    return per_user.groupBy("platform").agg(round_half_even(F.avg("updates"), 2).alias("update_rate"))


def tagged_item_count(books: DataFrame, tag: str = MAGIC_TAG) -> DataFrame:
    """Catalogue rows whose tag list contains ``tag`` exactly (case-sensitive)."""
    tags = "published_topic_title_list"
    return books.agg(F.count_if(array_has(tags, tag)).cast("bigint").alias("tagged_items"))


def missing_tag_audit(
    books: DataFrame, word: str = MAGIC_WORD, tag: str = MAGIC_TAG, exclude_tag: str = FICTION_TAG
) -> DataFrame:
    """Catalogue rows whose title mentions ``word`` but carry neither ``tag`` nor ``exclude_tag``."""
    tags = "published_topic_title_list"
    cond = contains_ci("main_content_name", word) & ~array_has(tags, tag) & ~array_has(tags, exclude_tag)
    return books.agg(F.count_if(cond).cast("bigint").alias("untagged_items"))


def tags_per_item(books: DataFrame, tag: str = MAGIC_TAG) -> DataFrame:
    """Mean tag count over all rows and over rows tagged ``tag``; 2 places, half to even."""
    tags = "published_topic_title_list"
    n = array_len(tags)
    return books.agg(
        round_half_even(F.avg(n), 2).alias("avg_tags_all"),
        round_half_even(F.avg(F.when(array_has(tags, tag), n)), 2).alias("avg_tags_tagged"),
    )


def most_variable_segment(log: DataFrame, k: int = 1) -> DataFrame:
    """Country and exact mobile platform whose long-session hours vary most relative to the mean.

    Coefficient of variation = population standard deviation / mean, among
    groups with a positive mean; unrounded. Ties go to the smaller country,
    then the smaller platform.
    """
    agg = (
        log.groupBy("usage_country_name", "usage_platform_ru")
        .agg(
            F.stddev_pop("hours_sessions_long").alias("sd"),
            F.avg("hours_sessions_long").alias("mean"),
            F.count("*").alias("n"),
        )
        .where(_of_groups(exact_mobile_platform()))
    )
    out = agg.where(F.col("mean") > 0).select(
        "usage_country_name", "usage_platform_ru", (F.col("sd") / F.col("mean")).alias("coef_variation")
    )
    return out.orderBy(
        F.desc("coef_variation"), F.asc_nulls_last("usage_country_name"), F.asc_nulls_last("usage_platform_ru")
    ).limit(k)


# -- the same results in SQL, for checking with DuckDB, over tables listen_log and books -----------

_MOBILE_SQL = (
    "(contains(lower(usage_platform_ru), 'листок ios') OR contains(lower(usage_platform_ru), 'листок android'))"
)

TOP_CITIES_BY_HOURS_SQL = f"""
SELECT usage_geo_id_name AS place,
       round_even(round(sum(hours), 6), 0) AS total_hours,
       round_even(round(sum(CASE WHEN contains(lower(usage_platform_ru), 'ios')
                                THEN hours ELSE 0 END), 6), 0) AS ios_hours,
       round_even(round(sum(CASE WHEN contains(lower(usage_platform_ru), 'android')
                                THEN hours ELSE 0 END), 6), 0) AS android_hours
FROM listen_log
WHERE {_MOBILE_SQL}
  AND usage_country_name = 'Северия'
  AND usage_geo_id_name IS NOT NULL
  AND NOT contains(lower(usage_geo_id_name), 'федеральный округ')
GROUP BY usage_geo_id_name
ORDER BY total_hours DESC, place ASC
LIMIT 20
"""

TOP_DUAL_FORMAT_TITLES_SQL = f"""
SELECT b.main_content_name, b.main_author_name,
       round_even(round(sum(l.hours) * 100, 6), 0) / 100 AS total_hours,
       round_even(round(sum(CASE WHEN b.main_content_type = 'Book' THEN l.hours END) / count(CASE WHEN b.main_content_type = 'Book' THEN 1 END) * 100, 6), 0) / 100
           AS avg_read_hours,
       round_even(round(sum(CASE WHEN b.main_content_type = 'Audiobook' THEN l.hours END) / count(CASE WHEN b.main_content_type = 'Audiobook' THEN 1 END) * 100, 6), 0) / 100
           AS avg_listen_hours
FROM listen_log l JOIN books b ON l.main_content_id = b.main_content_id
WHERE {_MOBILE_SQL} AND b.main_content_type IN ('Book', 'Audiobook')
GROUP BY b.main_content_name, b.main_author_name
HAVING count(DISTINCT b.main_content_type) = 2
ORDER BY total_hours DESC, b.main_content_name ASC NULLS LAST, b.main_author_name ASC NULLS LAST
LIMIT 5
"""

TOP_AUTHORS_SQL = """
SELECT b.main_author_name,
       round_even(round(sum(l.hours) * 100, 6), 0) / 100 AS total_hours,
       count(DISTINCT CASE WHEN b.main_content_type = 'Book' THEN b.main_content_id END) AS text_books,
       round_even(round(sum(CASE WHEN b.main_content_type = 'Audiobook'
                                 AND (contains(lower(l.usage_platform_ru), 'ios')
                                      OR contains(lower(l.usage_platform_ru), 'android'))
                                THEN l.hours END)
                  / NULLIF(count(CASE WHEN b.main_content_type = 'Audiobook'
                                       AND (contains(lower(l.usage_platform_ru), 'ios')
                                            OR contains(lower(l.usage_platform_ru), 'android'))
                                      THEN 1 END), 0) * 100, 6), 0) / 100 AS avg_mobile_audio_hours
FROM listen_log l JOIN books b ON l.main_content_id = b.main_content_id
WHERE contains(lower(l.usage_platform_ru), 'листок') AND b.main_content_type IN ('Book', 'Audiobook')
GROUP BY b.main_author_name
HAVING count(*) FILTER (WHERE b.main_content_type = 'Audiobook') > 0
ORDER BY total_hours DESC, b.main_author_name ASC NULLS LAST
LIMIT 10
"""

USER_PREFERENCE_LABELS_SQL = f"""
WITH up AS (
    SELECT l.puid, l.usage_platform_ru AS platform,
           sum(l.hours) AS ph,
           sum(CASE WHEN b.main_content_type = 'Book' THEN l.hours ELSE 0 END) AS th,
           sum(CASE WHEN b.main_content_type = 'Audiobook' THEN l.hours ELSE 0 END) AS ah
    FROM listen_log l JOIN books b ON l.main_content_id = b.main_content_id
    WHERE {_MOBILE_SQL}
    GROUP BY l.puid, l.usage_platform_ru
), top AS (
    SELECT puid, platform FROM (
        SELECT puid, platform, row_number() OVER (PARTITION BY puid ORDER BY round(ph, 6) DESC, platform DESC) AS rn
        FROM up) WHERE rn = 1
), u AS (
    SELECT puid, sum(th) AS text_hours, sum(ah) AS audio_hours
    FROM up GROUP BY puid
)
SELECT u.puid, top.platform AS top_platform,
       CASE WHEN contains(lower(top.platform), 'android') THEN 'Android'
            WHEN contains(lower(top.platform), 'ios') THEN 'iOS' ELSE 'other' END AS main_platform,
       u.text_hours, u.audio_hours,
       CASE WHEN round(u.audio_hours, 6) >= round(0.7 * (u.text_hours + u.audio_hours), 6) THEN 'listener'
            WHEN round(u.text_hours, 6) >= round(0.7 * (u.text_hours + u.audio_hours), 6) THEN 'reader'
            ELSE 'both' END AS segment
FROM u JOIN top ON u.puid = top.puid
WHERE u.text_hours + u.audio_hours > 0
"""

PREFERENCE_SEGMENTS_SQL = f"""
SELECT main_platform, segment, count(*) AS users
FROM ({USER_PREFERENCE_LABELS_SQL}) labels
GROUP BY main_platform, segment
"""

WEEKEND_VS_WEEKDAY_SQL = """
WITH d AS (
    SELECT b.main_content_type, CAST(l.msk_business_dt_str AS DATE) AS day,
           sum(l.hours) AS h
    FROM listen_log l JOIN books b ON l.main_content_id = b.main_content_id
    WHERE contains(lower(l.usage_platform_ru), 'листок') AND b.main_content_type IN ('Book', 'Audiobook')
    GROUP BY b.main_content_type, CAST(l.msk_business_dt_str AS DATE)
)
SELECT main_content_type,
       round_even(round(sum(CASE WHEN dayofweek(day) IN (0, 6) THEN h END)
                  / NULLIF(count(CASE WHEN dayofweek(day) IN (0, 6) THEN 1 END), 0), 6), 0) AS avg_weekend_hours,
       round_even(round(sum(CASE WHEN dayofweek(day) NOT IN (0, 6) THEN h END)
                  / NULLIF(count(CASE WHEN dayofweek(day) NOT IN (0, 6) THEN 1 END), 0), 6), 0) AS avg_work_hours
FROM d GROUP BY main_content_type
"""

LATEST_VERSION_ADOPTION_SQL = f"""
WITH r AS (
    SELECT usage_platform_ru AS platform, puid, app_version,
           row_number() OVER (PARTITION BY usage_platform_ru, puid
                              ORDER BY msk_business_dt_str DESC, app_version DESC) AS rn
    FROM listen_log
    WHERE {_MOBILE_SQL} AND app_version IS NOT NULL
), u AS (SELECT platform, puid, app_version FROM r WHERE rn = 1),
m AS (SELECT platform, max(app_version) AS max_version FROM u GROUP BY platform)
SELECT u.platform, m.max_version,
       round_even(round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE u.app_version = m.max_version)
                  / count(*) * 100, 6), 0) / 100 AS adoption_pct
FROM u JOIN m ON u.platform = m.platform
GROUP BY u.platform, m.max_version
"""

_NUMERIC_KEY_SQL = "list_transform(string_split(app_version, '.'), lambda x: TRY_CAST(x AS INTEGER))"

LATEST_VERSION_ADOPTION_NUMERIC_SQL = f"""
WITH r AS (
    SELECT usage_platform_ru AS platform, puid, app_version, {_NUMERIC_KEY_SQL} AS vkey,
           row_number() OVER (PARTITION BY usage_platform_ru, puid
                              ORDER BY msk_business_dt_str DESC, {_NUMERIC_KEY_SQL} DESC, app_version DESC) AS rn
    FROM listen_log
    WHERE {_MOBILE_SQL} AND app_version IS NOT NULL
), u AS (SELECT platform, puid, app_version, vkey FROM r WHERE rn = 1),
m AS (SELECT platform, app_version AS max_version FROM (
        SELECT platform, app_version,
               row_number() OVER (PARTITION BY platform ORDER BY vkey DESC, app_version DESC) AS rn
        FROM u) WHERE rn = 1)
SELECT u.platform, m.max_version,
       round_even(round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE u.app_version = m.max_version)
                  / count(*) * 100, 6), 0) / 100 AS adoption_pct
FROM u JOIN m ON u.platform = m.platform
GROUP BY u.platform, m.max_version
"""

UPDATE_RATE_SQL = f"""
WITH u AS (
    SELECT usage_platform_ru AS platform, puid, count(DISTINCT app_version) - 1 AS updates
    FROM listen_log
    WHERE {_MOBILE_SQL} AND app_version IS NOT NULL
    GROUP BY usage_platform_ru, puid
)
SELECT platform, round_even(round(avg(updates) * 100, 6), 0) / 100 AS update_rate FROM u GROUP BY platform
"""

TAGGED_ITEM_COUNT_SQL = """
SELECT count(*) FILTER (WHERE coalesce(list_contains(published_topic_title_list, 'Магия'), false))
       AS tagged_items
FROM books
"""

MISSING_TAG_AUDIT_SQL = """
SELECT count(*) FILTER (
           WHERE contains(lower(main_content_name), 'магия')
             AND NOT coalesce(list_contains(published_topic_title_list, 'Магия'), false)
             AND NOT coalesce(list_contains(published_topic_title_list, 'Художественная литература'), false))
       AS untagged_items
FROM books
"""

TAGS_PER_ITEM_SQL = """
SELECT round_even(round(avg(coalesce(len(published_topic_title_list), 0)) * 100, 6), 0) / 100 AS avg_tags_all,
       round_even(round(avg(CASE WHEN coalesce(list_contains(published_topic_title_list, 'Магия'), false)
                           THEN coalesce(len(published_topic_title_list), 0) END) * 100, 6), 0) / 100
           AS avg_tags_tagged
FROM books
"""

MOST_VARIABLE_SEGMENT_SQL = """
SELECT usage_country_name, usage_platform_ru,
       stddev_pop(hours_sessions_long) / avg(hours_sessions_long) AS coef_variation
FROM listen_log
WHERE lower(usage_platform_ru) IN ('листок android', 'листок ios')
GROUP BY usage_country_name, usage_platform_ru
HAVING avg(hours_sessions_long) > 0
ORDER BY coef_variation DESC, usage_country_name ASC NULLS LAST, usage_platform_ru ASC NULLS LAST
LIMIT 1
"""


# -- jobs over a folder of input tables ------------------------------------------------------------


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def top_cities_by_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_by_hours(_log(spark, data_dir))


def top_dual_format_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_dual_format_titles(_log(spark, data_dir), _books(spark, data_dir))


def top_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_authors(_log(spark, data_dir), _books(spark, data_dir))


def preference_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preference_segments(user_preference_labels(_log(spark, data_dir), _books(spark, data_dir)))


def user_preference_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user labels as table ``user_preference_labels`` and return it."""
    labels = user_preference_labels(_log(spark, data_dir), _books(spark, data_dir))
    return replace_table(labels, USER_LABELS_TABLE, table_location(spark, data_dir, USER_LABELS_TABLE))


def weekend_vs_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_vs_weekday(_log(spark, data_dir), _books(spark, data_dir))


def latest_version_adoption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_version_adoption(_log(spark, data_dir))


def update_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return update_rate(_log(spark, data_dir))


def tagged_item_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_item_count(_books(spark, data_dir))


def missing_tag_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_tag_audit(_books(spark, data_dir))


def tags_per_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags_per_item(_books(spark, data_dir))


def most_variable_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_variable_segment(_log(spark, data_dir))


def latest_version_adoption_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_version_adoption_numeric(_log(spark, data_dir))


def audiobook_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiobook_candidates(read_table(spark, data_dir, "listen_log"), read_table(spark, data_dir, "books"))


AUDIOBOOK_CANDIDATES_SQL = """
WITH used AS (
    SELECT puid, hours, main_content_name, main_author_name, main_content_type
    FROM listen_log JOIN books USING (main_content_id)
    WHERE hours > 0 AND (lower(usage_platform_ru) LIKE '%листок ios%' OR lower(usage_platform_ru) LIKE '%листок android%')
)
SELECT main_content_name, main_author_name, sum(hours) AS text_hours, count(DISTINCT puid) AS readers,
       count(DISTINCT puid) FILTER (puid IN (SELECT puid FROM used WHERE main_content_type = 'Audiobook')) AS listeners
FROM used
WHERE main_content_type = 'Book' AND NOT EXISTS (
    SELECT 1 FROM books AS b
    WHERE b.main_content_type = 'Audiobook' AND b.main_content_name = used.main_content_name
      AND b.main_author_name IS NOT DISTINCT FROM used.main_author_name
)
GROUP BY main_content_name, main_author_name
"""
