"""Text operators against brute force, exact round trips and held-out labels, on texts made up for the tests."""

from __future__ import annotations

import base64
import itertools
import json
import random
import re

import pyarrow as pa
import pytest
import sentencepiece

from spark_insights.llm.decontamination import decontaminate, find_benchmark_words
from spark_insights.llm.graphs import connected_components
from spark_insights.llm.html_extraction import PageWeights, main_text
from spark_insights.llm.language_id import fit_language_model, identify_languages
from spark_insights.llm.line_dedup import remove_repeated_lines
from spark_insights.llm.near_duplicates import link_near_duplicates
from spark_insights.llm.pieces import vocabulary_path
from spark_insights.llm.quality_classifier import fit_quality_model, score_quality
from spark_insights.llm.quality_rules import apply_quality_rules
from spark_insights.llm.secret_scan import find_secrets
from spark_insights.llm.sentencepiece_codec import Codec
from spark_insights.llm.toxicity import ToxicLexicon, fit_toxic_lexicon, fold, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, score string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "1 2 3", "Ünï çödé 你好 🙂", "word " * 3000, "x" * 5000]
WORDS = [f"{a}{b}{c}" for a, b, c in itertools.product(["ka", "mo", "ri", "tel"], ["no", "sa", "vu"], ["", "n", "ta", "lis"])]


def frame(spark, texts, langs=None, first=0):
    rows = [(first + k, t, (langs or ["en"] * len(texts))[k], "s", "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def prose(rng, words=80):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng).split()
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    found = by_id(link_near_duplicates(frame(spark, texts), 3, 0.85))
    assert [found[k]["component_id"] for k in range(len(texts))] == parent
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 50), (61, 60)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {k: 1 for k in range(2, 41)} | {61: 60}


def test_benchmark_words_match_brute_force(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (30, 12, 10, 3)] + [None, ""]
    texts = list(ODD_TEXTS) + [
        f"{prose(rng, 20)} Zebra. {' '.join(items[k % 4].upper().split()[a : a + n])} zebra {prose(rng, 20)}"
        for k, (a, n) in enumerate([(0, 30), (2, 10), (0, 9), (0, 3), (5, 11), (0, 12)])
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = by_id(find_benchmark_words(frame(spark, texts), benchmark))
    for k, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in enumerate(map(words, items)):
            size = min(10, len(item))
            for a, b in itertools.product(range(len(item) - size + 1), range(len(own) - size + 1)) if size else ():
                if item[a : a + size] == own[b : b + size]:
                    hit |= set(range(b, b + size))
                    names.add(str(name))
        assert (sorted(found[k]["hit_words"]), found[k]["hit_items"]) == (sorted(hit), sorted(names))
    cleaned = by_id(decontaminate(frame(spark, texts), benchmark))
    assert cleaned[0]["text"] is None and cleaned[4]["text"] == "a"
    assert not any(items[1].upper() in (r["text"] or "") for r in cleaned.values())
    assert by_id(find_benchmark_words(frame(spark, texts), benchmark.limit(0)))[4]["n_words"] == 1


def test_line_dedup_cuts_the_later_copy(spark):
    rng = random.Random(7)
    passage = [prose(rng, 12), "Short one.", prose(rng, 40)]
    own = [prose(rng, 15) for _ in range(4)]
    texts = ["\n".join([own[0], *passage]), "\n".join([own[1], *passage, "", own[2]]), "\n".join(["Short one.", own[3]]), None, ""]
    found = by_id(remove_repeated_lines(frame(spark, texts)))
    assert [found[k]["text"] for k in range(5)] == [texts[0], f"{own[1]}\n{own[2]}", texts[2], None, ""]


def test_line_dedup_needs_a_passage_of_one_document(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 6) for _ in range(4))
    first, second = f"{a}\n{b}\n{c}", f"{d}\n{prose(rng, 9)}"
    texts = [first, second, f"{c}\n{b}\n{a}", f"{a}\n{d}", f"{d}\n{b}\n \n{c}\n{a}"]
    found = by_id(remove_repeated_lines(frame(spark, texts)))
    assert [found[k]["text"] for k in range(5)] == [*texts[:4], f"{d}\n{a}"]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(10)
    stock = [prose(rng, size) for size in (1, 1, 2, 3, 3, 4, 6, 8, 9, 10, 14)]
    docs = [[rng.choice(stock) for _ in range(rng.randrange(12))] for _ in range(60)]
    found = by_id(remove_repeated_lines(frame(spark, ["\n".join(lines) for lines in docs])))
    earlier = set()
    for k, lines in enumerate(docs):
        runs = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        runs = [(i, j) for i, j in runs if len(" ".join(lines[i:j]).split()) >= 10]
        gone = {p for i, j in runs if tuple(lines[i:j]) in earlier for p in range(i, j)}
        assert found[k]["text"] == "\n".join(line for p, line in enumerate(lines) if p not in gone)
        assert found[k]["removed_lines"] == len(gone)
        earlier |= {tuple(lines[i:j]) for i, j in runs}


def test_line_dedup_finds_short_lines_and_text_without_spaces(spark):
    # All texts here are made up for the test.
    verse = "\n".join(f"{w} {w}n" for w in WORDS[:6])
    chinese, thai = "河边的小路从老磨坊开始\n沿着水流一直走到桥头那里", "เส้นทางเริ่มต้นที่โรงสีเก่าและเดินตามแม่น้ำไปจนถึงสะพาน"
    passages = [verse, chinese, thai, "你好\n谢谢", "ขอบคุณ"]
    found = by_id(remove_repeated_lines(frame(spark, [*passages, *(f"{p}\nown" for p in passages)])))
    assert [found[5 + k]["text"] for k in range(5)] == ["own"] * 3 + ["你好\n谢谢\nown", "ขอบคุณ\nown"]


def test_codec_equals_the_library_and_gives_texts_back():
    rng = random.Random(9)
    letters = "abcdefghij ▁  .,\n\t0aeiouéß你🙂ntrs"
    texts = [t for t in ODD_TEXTS] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(300)]
    codec, library = Codec(vocabulary_path()), sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    tokens = codec.encode(pa.array(texts, pa.string()))
    assert codec.decode(tokens).to_pylist() == [t or "" for t in texts]
    for text, ids in zip(texts, tokens.to_pylist()):
        if "▁" not in (text or ""):  # the library reads that character as a space
            assert ids == library.encode(text or "")


def test_language_id_on_held_out_texts(spark):
    rng = random.Random(11)
    stock = {"aa": ["the", "thing", "with", "other", "when"], "bb": ["que", "para", "niño", "ción", "los"]}
    texts = [(lang, " ".join(rng.choices(stock[lang], k=20))) for lang in ("aa", "bb") * 30]
    docs = frame(spark, [t for _, t in texts], [lang for lang, _ in texts])
    model = fit_language_model(docs.where("doc_id < 40"), vocabulary_path())
    found = by_id(identify_languages(docs, model))
    assert all(found[k]["lang_pred"] == lang for k, (lang, _) in enumerate(texts))
    odd = by_id(identify_languages(frame(spark, ODD_TEXTS), model))
    assert [odd[k]["lang_pred"] == "und" for k in range(6)] == [True, True, True, True, False, True]
    assert fit_language_model(docs.limit(0), vocabulary_path()).languages == ["und"]


def test_quality_and_toxicity_learn_from_labels(spark):
    rng = random.Random(13)
    good = [prose(rng) for _ in range(60)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(rng).split()) for _ in range(60)]
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(0, 120, 2)], "doc_id long, quality int")
    docs = frame(spark, good + bad + ODD_TEXTS)
    scores = by_id(score_quality(docs, fit_quality_model(docs, labels)))
    assert min(scores[k]["score"] for k in range(60)) > max(scores[k]["score"] for k in range(60, 120))
    assert all(0 <= r["score"] <= 1 for r in scores.values())

    rude = [f"{prose(rng, 10)} numskull {prose(rng, 10)}" for _ in range(40)]  # an insult stands in for others
    docs = frame(spark, good + rude + ODD_TEXTS)
    lexicon = fit_toxic_lexicon(docs, spark.createDataFrame([(k, int(k >= 60)) for k in range(100)], "doc_id long, toxic int"))
    scores = by_id(score_toxicity(docs, lexicon))
    assert all((scores[k]["score"] >= 0.5) == (60 <= k < 100) for k in range(100 + len(ODD_TEXTS)))


def test_folding_and_exceptions():
    lexicon = ToxicLexicon({" clown ": 1.0, " idiot ": 1.0})
    assert fold("1d10t C1оwn") == "idiot ciown"
    assert [len(lexicon.matches(t)) for t in ("you 1d10t", "a clown fish", "CLOWN!", "idiotic", "")] == [1, 0, 1, 0, 0]


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<script>x", "<!-- open", "<div class='ad'>Buy now</div>"])
def test_pages_without_main_text(page):
    assert main_text(page, PageWeights()) in ("", "<")


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="ad">Buy it now</div>
    <article><h1>Tea &amp; toast</h1><p>Boil <a href="x">the
    water</a>.<p>Wait.<div class="comments"><p>Nice one!</p></div></article><footer>&copy; us</footer>"""
    assert main_text(page, PageWeights()) == "Tea & toast\n\nBoil the water.\n\nWait."


@pytest.mark.parametrize("around", ["article", "div"])
@pytest.mark.parametrize("box", ["div class='newsletter'", "div class='ad'", "form", "div class='notice'", "div class='comments'"])
def test_long_boxes_do_not_part_an_article(box, around):
    inside = "<ul>" + "<li><a>Get our best offers every week</a></li>" * 40 + "</ul>"
    box = f"<{box}>{inside}</{box.split()[0]}>"
    page = f"<body><nav>Home</nav><{around}><h1>Tea</h1>{box}<p>{'Boil the water. ' * 20}</p>{box}<p>Enjoy.</p></{around}><footer>Us</footer>"
    assert main_text(page, PageWeights()) == f"Tea\n\n{('Boil the water. ' * 20).strip()}\n\nEnjoy."


def test_secrets_need_structure_or_a_pattern():
    # All credentials here are made up for the test.
    part = lambda v: base64.urlsafe_b64encode(json.dumps(v).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'someone'})}.c2ln"
    hidden = base64.b64encode(b"password = correct-horse-battery").decode()
    key = base64.b64encode(bytes([0x30, 22, 2, 1, 0, 4, 17]) + bytes(17)).decode()
    text = f"é Password: 'hunter2hunter2' token=short AKIA{'A1' * 8} {'0a' * 16} {token} {hidden} -----BEGIN KEY-----{key}-----END KEY-----"
    base, spans = find_secrets(text)
    assert [s[0] for s in base] == ["assign", "access", "hex"]
    assert base[0] == ("assign", 2, text.index("' token"))
    assert [s[0] for s in spans if s not in base] == ["token", "text", "key"]
    assert find_secrets("eyJhbGciOiJub3QganNvbn0.eyJ4.abc " + "Q" * 60) == ([], [])


@pytest.mark.parametrize("line_break", ["\n", "\\n", "\\r\\n", "\\\\n"])
def test_secrets_in_keys_with_written_line_breaks(line_break):
    # The key is made up for the test: a number of 120 bytes in a sequence.
    key = base64.b64encode(bytes([0x30, 125, 2, 1, 0, 4, 120]) + bytes(range(120))).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *(key[k : k + 64] for k in range(0, len(key), 64)), "-----END PRIVATE KEY-----"]
    text = f'{{"private_key": "{line_break.join(lines)}{line_break}"}}'
    assert find_secrets(text) == ([], [("key", text.index("-----BEGIN"), text.rindex("-----") + 5)])


@pytest.mark.parametrize("secret", [b"token=abcdefgh", b"password=hunter2hunt"])
def test_short_encoded_secrets(secret):
    # The credentials are made up for the test.
    for encoded in (base64.b64encode(secret).decode(), base64.b64encode(secret).decode().rstrip("="), secret.hex().upper()):
        assert find_secrets(f"see {encoded} there") == ([], [("text", 4, 4 + len(encoded))])
        assert find_secrets(f"see\\n{encoded} there") == ([], [("text", 5, 5 + len(encoded))])


def test_quality_rules_counts_and_verdicts(spark):
    rng = random.Random(17)
    good = ["\n".join(prose(rng, 30) for _ in range(3)) for _ in range(40)]
    noisy = " ".join(f"{w}%%%" for w in prose(rng, 90).split())
    found = by_id(apply_quality_rules(frame(spark, [*good, noisy, "a b c a b c\nx\nx", *ODD_TEXTS])))
    assert sum(found[k]["kept"] for k in range(40)) >= 38 and not found[40]["kept"] and not found[40]["base_failed"]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [found[41][c] for c in counts] == [8, 8, 0, 1, 6]
    assert all(found[42 + k]["base_failed"] for k in range(len(ODD_TEXTS)))
    assert apply_quality_rules(frame(spark, ["x"]).limit(0)).count() == 0
