"""Page structure and secret candidates: brute-force comparisons, unusual boxes and long inputs."""

from __future__ import annotations

import base64
import json
import random
import re
import time

import pytest

from spark_insights.llm import secret_scan
from spark_insights.llm.html_extraction import PageWeights, best_run, main_text
from spark_insights.llm.secret_scan import find_secrets

WEIGHTS = PageWeights()


def test_best_run_is_the_best_of_all_runs():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        start, end = best_run(scores)
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *sums])


@pytest.mark.parametrize("part", ["<div>", "<p><b>", "<div class='zone'>", "<li><div>"])
def test_deep_pages_take_linear_time(part):
    started = time.monotonic()
    assert main_text(part * (100_000 // part.count("<")) + "Boil the water.", WEIGHTS).endswith("Boil the water.")
    assert time.monotonic() - started < 10


@pytest.mark.parametrize(
    "box",
    [
        "<div class='zq7x'><a href='a'>Storm in the north</a> <a href='b'>Fair in the south</a></div>",
        "<div id='qqbar'>Let us keep your settings <button>Fine</button></div>",
        "<div class='consent'>We keep data</div>",
        "<div class='disclaimer'>No advice is given here</div>",
        "<div class='guestbook'><div class='remark'>Nice one</div></div>",
        "<header class='byline'>By the editors</header>",
    ],
)
def test_boxes_are_left_out_by_name_or_shape(box):
    # All pages here are made up for the test.
    text = "Boil the water and wait until it is still before you pour it."
    page = f"<body><article><h1>Tea</h1>{box}<p>{text}</p>{box}<p>Enjoy.</p></article>{box}</body>"
    assert main_text(page, WEIGHTS) == f"Tea\n\n{text}\n\nEnjoy."


def test_unknown_names_around_an_article_do_not_hide_it():
    page = "<div id='zq'><ul class='menu'>" + "<li><a>Home</a></li>" * 50 + "</ul><div class='xk'><h1>Tea</h1><p>Boil <a>water</a>.</p></div></div>"
    assert main_text(page, WEIGHTS) == "Tea\n\nBoil water."


def _slow_spans(text: str) -> list[tuple[str, int, int]]:
    """The three base patterns, read character by character."""
    found = []
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(at: int, allowed) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    at = 0
    while at < len(text):
        end = None
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].lower() == name and text[at : at + len(name)].isascii():
                k = at + len(name)
                k += text[k : k + 1] in ('"', "'") and k < len(text)
                k = run(k, " ")
                if text[k : k + 1] not in (":", "="):
                    continue
                k = run(k + 1, " ")
                k += text[k : k + 1] in ('"', "'") and k < len(text)
                if run(k, value) > k:
                    end = run(k, value)
                    if end - k >= 8:
                        found.append(("assign", at, end))
                    break
        at = end or at + 1
    for kind, head, allowed, least in (
        ("access", "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 16),
        ("hex", "", set("0123456789abcdef"), 32),
    ):
        at = 0
        while at < len(text):
            end = run(at + len(head), allowed) if text.startswith(head, at) else at
            if end - at >= least:
                found.append((kind, at, end))
            at = end if end > at + len(head) else at + 1
    return found


def test_base_patterns_match_a_plain_reading():
    rng = random.Random(9)
    # Pieces of credentials, made up for the test.
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "hunter2", "abcdef01", "AKIA", "ABCD1234", "0f" * 8, "é", "\n", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert sorted(find_secrets(text)[0]) == sorted(_slow_spans(text)), text


def test_patterns_are_not_tried_on_plain_words(monkeypatch):
    for pattern in ("_ASSIGN", "_HEX", "_BASE64", "_HEX_ANY"):
        monkeypatch.setattr(secret_scan, pattern, None)
    assert find_secrets("Boil the water: wait until it is still = ready, then pour it at /srv/tea.") == ([], [])


def test_patterns_tried_in_places_find_what_they_find_in_the_whole_text():
    rng = random.Random(11)
    # Pieces of credentials and of encoded values, made up for the test.
    parts = ["password", "toKen", "API_KEY", "passwd", "=", ":", " ", "\n", "\\n", "\\", "-", "_", "/", "==", "A" * 18, "A" * 19, "0f" * 14, "0F" * 8, "f", "é", "ж", "\ud800", "ſecret", "\U0001f600"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        runs = secret_scan._long_runs(text)
        for pattern in (secret_scan._HEX, secret_scan._BASE64, secret_scan._HEX_ANY):
            found = [(m.span(), m.span(m.re.groups)) for m in secret_scan._in_runs(pattern, text, runs)]
            assert found == [(m.span(), m.span(m.re.groups)) for m in pattern.finditer(text)], text
        assigned = [m.span() for m in secret_scan._assignments(text)]
        assert assigned == [m.span() for m in secret_scan._ASSIGN.finditer(text)], text


@pytest.mark.parametrize("before", ["", "/srv/data/", "key-", "a_", "x/yy/zzz/", "a-b+c_"])
def test_encoded_secrets_after_a_path_or_prefix(before):
    # A made-up password.
    encoded = base64.b64encode(b"password=hunter2hunt").decode()
    start = 4 + len(before)
    assert find_secrets(f"see {before}{encoded} there") == ([], [("text", start, start + len(encoded))])


def test_signed_tokens_after_a_prefix():
    # A made-up token.
    part = lambda v: base64.urlsafe_b64encode(json.dumps(v).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'someone'})}.c2ln"
    for before in ("", "Bearer_", "eyJ-", "id-"):
        assert find_secrets(f"{before}{token}")[1] == [("token", len(before), len(before) + len(token))]


@pytest.mark.parametrize("after", ["", "\n", "\nRegards", " and more"])
@pytest.mark.parametrize("size", [100, 139, 141])
def test_wrapped_keys_without_a_frame(size, after):
    # A sequence of two numbers in DER, made up for the test.
    number = bytes([2, 0x81, size]) + bytes(k % 251 + 1 for k in range(size))
    body = number + bytes([2, 1, 3])
    encoded = base64.b64encode(bytes([0x30, 0x81, len(body)]) + body).decode()
    key = "\n".join(re.findall(".{1,64}", encoded))
    assert find_secrets(f"Key:\n{key}{after}")[1] == [("key", 5, 5 + len(key))]


@pytest.mark.parametrize("part", ["eyJ", "eyJhbGci", "a/", "MII/", "A" * 64 + "\n", "-----BEGIN A-----", "token", "0"])
def test_long_runs_take_linear_time(part):
    started = time.monotonic()
    find_secrets(part * (400_000 // len(part)) + ".eyJabc.x")
    assert time.monotonic() - started < 10
