"""Content analyses on small hand-built logs: platform filters, empty sums, ties."""

from __future__ import annotations

import pytest

from spark_insights.plans import content
from spark_insights.sources.tables import BOOKS_SCHEMA, LISTEN_LOG_SCHEMA

# Made-up catalogue and usage rows for the tests.
BOOKS = [
    (1, "Книга", "Автор", "Book", ["Магия"]),
    (2, "Книга", "Автор", "Audiobook", ["Магия", "Художественная литература"]),
    (3, "Подкаст", None, "Podcast", None),
    (4, "Другая", "Автор", "Book", []),
]


def _log(spark, rows):
    full = [
        (puid, cid, platform, place, "Северия", day, version, hours, hours)
        for (puid, cid, platform, place, day, version, hours) in rows
    ]
    return spark.createDataFrame(full, LISTEN_LOG_SCHEMA)


def _books(spark):
    return spark.createDataFrame(BOOKS, BOOKS_SCHEMA)


def test_single_format_user_keeps_segment(spark):
    log = _log(
        spark,
        [
            (10, 1, "Листок iOS", "Город", "2026-09-01", "5.9", 2.0),
            (11, 2, "листок android", "Город", "2026-09-01", "5.9", 1.0),
            (11, 1, "листок android", "Город", "2026-09-02", "5.9", 1.0),
            (12, 3, "Листок iOS", "Город", "2026-09-01", "5.9", 3.0),
            (13, 1, "Листок Web", "Город", "2026-09-01", None, 5.0),
        ],
    )
    labels = {r["puid"]: r for r in content.user_preference_labels(log, _books(spark)).collect()}
    assert labels[10]["audio_hours"] == 0.0 and labels[10]["segment"] == "reader"
    assert labels[11]["segment"] == "both" and labels[11]["main_platform"] == "Android"
    assert 12 not in labels  # podcast hours only: no text or audio
    assert 13 not in labels  # web is not mobile


def test_top_platform_ties_go_to_larger_name(spark):
    log = _log(
        spark,
        [
            (20, 1, "Листок Android", "Город", "2026-09-01", "6.1", 1.0),
            (20, 1, "Листок iOS", "Город", "2026-09-01", "6.1", 1.0),
        ],
    )
    row = content.user_preference_labels(log, _books(spark)).first()
    assert row["top_platform"] == "Листок iOS" and row["main_platform"] == "iOS"


def test_platform_filters_differ(spark):
    log = _log(
        spark,
        [
            (1, 1, "Листок iOS Beta", "A", "2026-09-01", "5.9", 1.0),
            (1, 1, "ЛИСТОК IOS", "A", "2026-09-01", "5.9", 1.0),
            (1, 1, "Партнёр iOS", "A", "2026-09-01", "5.9", 1.0),
            (1, 1, "Листок Web", "A", "2026-09-01", None, 1.0),
            (1, 1, "Smart TV", "A", "2026-09-01", None, 1.0),
        ],
    )
    plats = [r[0] for r in log.select("usage_platform_ru").collect()]
    mobile = [r[0] for r in log.select(content.mobile_platform()).collect()]
    app = [r[0] for r in log.select(content.app_platform()).collect()]
    any_mobile = [r[0] for r in log.select(content.any_mobile_platform()).collect()]
    exact = [r[0] for r in log.select(content.exact_mobile_platform()).collect()]
    assert dict(zip(plats, mobile)) == {
        "Листок iOS Beta": True, "ЛИСТОК IOS": True, "Партнёр iOS": False, "Листок Web": False, "Smart TV": False
    }
    assert app == [True, True, False, True, False]
    assert any_mobile == [True, True, True, False, False]
    assert exact == [False, True, False, False, False]


def test_top_cities_skips_districts_and_missing_places(spark):
    log = _log(
        spark,
        [
            (1, 1, "Листок iOS", "Центральный Федеральный округ", "2026-09-01", "5.9", 9.0),
            (1, 1, "Листок iOS", None, "2026-09-01", "5.9", 9.0),
            (1, 1, "Листок iOS", "Б", "2026-09-01", "5.9", 2.5),
            (1, 1, "Листок Android", "Б", "2026-09-01", "5.9", 1.0),
            (1, 1, "Листок iOS", "А", "2026-09-01", "5.9", 3.5),
        ],
    )
    rows = [tuple(r) for r in content.top_cities_by_hours(log).collect()]
    # 3.5 rounds half to even to 4, 2.5 to 2 and 1.0 stays 1; the tie at 4 goes to the smaller name.
    assert rows == [("А", 4.0, 4.0, 0.0), ("Б", 4.0, 2.0, 1.0)]


def test_tag_counts_treat_null_lists_as_empty(spark):
    books = _books(spark)
    assert content.tagged_item_count(books).first()[0] == 2
    assert content.missing_tag_audit(books).first()[0] == 0
    r = content.tags_per_item(books).first()
    assert r["avg_tags_all"] == pytest.approx(0.75)
    assert r["avg_tags_tagged"] == pytest.approx(1.5)


def test_update_rate_and_adoption(spark):
    log = _log(
        spark,
        [
            (1, 1, "Листок iOS", "А", "2026-09-01", "5.9", 1.0),
            (1, 1, "Листок iOS", "А", "2026-09-03", "5.10", 1.0),
            (2, 1, "Листок iOS", "А", "2026-09-02", "5.9", 1.0),
            (2, 1, "Листок iOS", "А", "2026-09-02", "5.8", 1.0),
            (3, 1, "Листок iOS", "А", "2026-09-02", None, 1.0),
        ],
    )
    rate = content.update_rate(log).first()
    assert rate["update_rate"] == 1.0  # users 1 and 2 saw two versions; user 3 has none
    text = content.latest_version_adoption(log).first()
    assert (text["max_version"], text["adoption_pct"]) == ("5.9", 50.0)
    numeric = content.latest_version_adoption_numeric(log).first()
    assert (numeric["max_version"], numeric["adoption_pct"]) == ("5.10", 50.0)


def test_adoption_with_repeated_rows_and_missing_values(spark):
    rows = [
        (1, 1, "Листок iOS", "А", "2026-09-01", "5.9", 1.0),
        (1, 1, "Листок iOS", "А", "2026-09-01", "5.9", 1.0),
        (1, 1, "Листок iOS", "А", None, "6.0", 1.0),  # a missing day comes before all others
        (None, 1, "Листок iOS", "А", None, "5.8", 1.0),  # rows without a user count as one user's
        (None, 1, "Листок iOS", "А", None, "5.7", 1.0),
        (2, 1, "ЛИСТОК IOS", "А", "2026-09-01", "", 1.0),
        (2, 1, None, "А", "2026-09-02", "7.0", 1.0),
        (3, 1, "Листок Web", "А", "2026-09-02", "7.0", 1.0),
    ]
    for query in (content.latest_version_adoption, content.latest_version_adoption_numeric):
        assert sorted(map(tuple, query(_log(spark, rows)).collect())) == [("ЛИСТОК IOS", "", 100.0), ("Листок iOS", "5.9", 50.0)]
        assert query(_log(spark, [])).count() == 0


def test_hours_are_summed_whole_and_rounded_at_ties(spark):
    seconds = [(1, 2, "Листок iOS", "А", "2026-09-01", "5.9", 3 / 3600)] * 18  # 54 seconds are 0.015 hours
    title = content.top_authors(_log(spark, seconds), _books(spark)).first()
    assert (title["total_hours"], title["text_books"], title["avg_mobile_audio_hours"]) == (0.02, 0, 0.0)
    long = [(1, 1, "Листок iOS", "А", "2026-09-01", "5.9", 1e13), (1, 2, "Листок iOS", "А", "2026-09-01", "5.9", 1.0)]
    assert content.top_dual_format_titles(_log(spark, long), _books(spark)).first()["total_hours"] == 1e13 + 1


def test_building_a_log_query_starts_no_job(spark):
    log, books = _log(spark, [(1, 1, "Листок iOS", "А", "2026-09-01", "5.9", 1.0)]), _books(spark)
    spark.sparkContext.setJobGroup("building", "queries are only declared here")
    for query in (content.top_authors, content.top_dual_format_titles, content.user_preference_labels, content.weekend_vs_weekday):
        query(log, books)
    for query in (content.top_cities_by_hours, content.latest_version_adoption, content.update_rate, content.most_variable_segment):
        query(log)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")
