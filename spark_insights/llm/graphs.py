"""Connected components of graphs that only fit on a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.job_state import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (``a``, ``b``) that isn't its component's smallest: ``node``, ``root``.

    Alternates large-star and small-star steps: each hangs a node's neighbours below
    the smallest of them, until every component is one star. Minima are aggregated, so
    no task holds all neighbours of a node, and a few rounds do for any component.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = checkpointed(links)
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = checkpointed(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.withColumnRenamed("least", "b"))
            .distinct()
        )
        before, state = state, _fingerprint(links)
        if before == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
