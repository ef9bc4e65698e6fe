"""Groups of near copies that are cut into many blocks, and nodes with many links, on texts made up for the tests."""

from __future__ import annotations

import random

from spark_insights.llm import near_duplicates
from spark_insights.llm.graphs import connected_components


def test_cut_groups_have_the_components_of_whole_ones(spark, monkeypatch):
    rng = random.Random(12)
    words = [f"{a}{b}{c}" for a in ("ka", "mo", "ri", "tel") for b in ("no", "sa", "vu") for c in ("", "n", "ta")]
    texts = []
    for size in (60, 30, 1, 1):
        base = rng.choices(words, k=120)
        for _ in range(size):  # a chain of changes: its ends are unlike, its neighbours alike
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    components = []
    for rows in (1000, 4):
        monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", rows)
        found = near_duplicates.link_near_duplicates(docs, 3, 0.85).collect()
        components.append(sorted((r.doc_id, r.component_id) for r in found))
    sets = [set(zip(t.split(), t.split()[1:], t.split()[2:])) for t in texts]
    roots = list(range(len(texts)))
    for _ in texts:
        for a, own in enumerate(sets):
            roots[a] = min(roots[b] for b, other in enumerate(sets) if 100 * len(own & other) >= 85 * len(own | other))
    assert components[0] == components[1] == list(enumerate(roots))
    assert len(set(roots)) < 20


def test_nodes_with_many_links(spark):
    star = [(0, k) for k in range(1, 3000)] + [(5000 + k, 5001 + k) for k in range(40)]
    found = connected_components(spark.createDataFrame([(b, a) for a, b in star], "a long, b long"))
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {k: 0 for k in range(1, 3000)} | {5001 + k: 5000 for k in range(40)}
