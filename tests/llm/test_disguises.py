"""Disguised words and long texts in the toxicity score, with harmless stand-ins for toxic words."""

from __future__ import annotations

import pytest

from spark_insights.llm.toxicity import ToxicLexicon

LEXICON = ToxicLexicon({" grumble ": 1.0, " wombat": 0.9})


@pytest.mark.parametrize(
    "word",
    ["GRUMBLE", "grumbl3", "grumbⅼe", "ｇｒｕｍｂｌｅ", "𝐠𝐫𝐮𝐦𝐛𝐥𝐞", "gru​mb­le", "g̶r̶u̶m̶b̶l̶e", "grumblе", "Ⓖrumble"],
)
def test_disguises_match_where_they_stand(word):
    text = f"so ​{word}, he said"
    assert [text[a:b] for a, b, _ in LEXICON.matches(text)] == [word.rstrip("̶")]


def test_accented_words_are_words_of_their_own():
    assert LEXICON.matches("grümble wömbat") == []


def test_long_texts_need_more_matches():
    assert LEXICON.score("what a grumble")[0] > 0.5
    assert LEXICON.score("plain words here. " * 280_000 + "grumble grumble")[0] < 0.5
    assert LEXICON.score("plain words here. " * 50 + "grumble wombats grumble")[0] > 0.5
