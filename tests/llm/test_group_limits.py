"""Limits of the quality rules as groups of texts grow, on texts made up for the tests."""

from __future__ import annotations

import random

from spark_insights.llm.quality_rules import apply_quality_rules


def test_one_more_text_hardly_changes_verdicts(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "mo", "ri", "tel", "su") for b in ("no", "sa", "vu", "lis", "")]
    text = lambda signs: " ".join(rng.choice(words) for _ in range(60)) + " #" * signs
    plain = [(k, text(0), "en", "plain") for k in range(1500)]
    signed = [(10_000 + k, text(rng.randrange(30)), "en", "signs") for k in range(200)]
    kept = []
    for count in (199, 200):
        docs = spark.createDataFrame(plain + signed[:count], "doc_id long, text string, lang string, source string")
        kept.append({r.doc_id for r in apply_quality_rules(docs).where("kept").collect()})
    assert len(kept[0] ^ kept[1]) <= 3
