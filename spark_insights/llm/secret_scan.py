r"""Finds secrets in texts: patterns first, then confirmation by decoding.

Three patterns report on their own: values assigned to names such as ``password`` or
``api_key`` (8 characters or more), access key ids (``AKIA``, 16 or more) and runs of
lower-case hex digits (32 or more).

Everything else must prove itself by its structure. A candidate in base64 or hex is decoded
and reported only when its bytes parse; line breaks in a key may be written as ``\n``, as in JSON:

- ``token``: a signed token, whose header and claims are JSON objects and whose header
  names an algorithm
- ``key``: a DER key or certificate, a sequence whose nested lengths add up exactly
- ``ssh``: an OpenSSH private key or a public key blob of length-prefixed fields
- ``text``: encoded text that itself holds a value assigned to a secret's name

Paths, prefixes and other words that base64 characters join to a candidate are no part of it:
``/data/key-`` before an encoded password is left out. A key wrapped over several lines needs no
BEGIN and END around it.

The time grows about in line with the text, however long. Most words can be no secret, so a quick
search finds the long runs and the names of secrets first, and the patterns are tried only there.
Equal secrets count wherever they stand.
Positions are code points, the end exclusive. NULL and empty texts hold nothing.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spark_insights.llm.text_arrays import append_columns

#: Pattern and least length of what it must match, in the order in which equal starts are listed.
_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGN = re.compile(_ASSIGNED, re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: What an assignment starts with, in lower case.
_NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")

_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{13,}+)\.eyJ[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]*+")
_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]{1,40}-----([A-Za-z0-9+/=\\\s]+)-----END [A-Z0-9 ]{1,40}-----")
#: The shortest assignment, such as token=abcdefgh, has 14 bytes: 19 characters in base64 and 28 in hex.
_BASE64 = re.compile(r"(?:(?<=\\)[nrt])?([A-Za-z0-9+/_-]{19,}={0,2})")
#: Turns every character of base64 or hex into an x and all others but the padding into spaces.
_MARKS = bytes(
    ord("x" if chr(c) in string.ascii_letters + string.digits + "+/_-" else "=" if chr(c) == "=" else " ")
    for c in range(256)
)
#: Runs of the least length of ``_BASE64``, written out because plain text is found faster than a repeat.
_LONG_RUN = re.compile(b"x" * 19 + b"x*={0,2}")
#: Characters of base64 that also join other words to it, as in a path or a prefixed name.
_JOINTS = re.compile(r"[/_+-]+")
#: Full lines of a wrapped key, and the rest of it.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/=])((?:[A-Za-z0-9+/]{60,76}+\s{1,9}+)++)([A-Za-z0-9+/]*+={0,2})")
_HEX_ANY = re.compile(r"(?<![0-9A-Fa-f])((?:[0-9A-Fa-f]{2}){14,})(?![0-9A-Fa-f])")
_JSON = json.JSONDecoder()
_FIRST_KEY = re.compile(r'\{"(?:[^"\\]|\\.)*+"\s*:', re.DOTALL)
#: White space, also where it is written as an escape, and the backslashes of other escapes.
_BREAKS = re.compile(r"\s|\\+[nrt]?")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "key", "ssh", "text")

_FIELDS = StructType(
    [StructField(f"n_{k}", LongType()) for k in BASE_KINDS]
    + [StructField("base_sha256", StringType()), StructField("spans", StringType())]
)

Span = tuple[str, int, int]


def _one_byte_each(text: str) -> bytes:
    """The text with one byte a character, so that places in both agree; only ASCII characters are kept."""
    return text.encode("ascii", "replace")


def _assignments(text: str) -> Iterator[re.Match]:
    """What ``_ASSIGN`` finds, tried only where a secret's name stands."""
    lower = _one_byte_each(text).lower()
    done = 0
    for at in sorted(m.start() for name in _NAMES if name in lower for m in re.finditer(name, lower)):
        m = _ASSIGN.match(text, at) if at >= done else None
        if m:
            done = m.end()
            yield m


def _long_runs(text: str) -> list[tuple[int, int]]:
    """Start and end of the runs of base64 characters, padding included, that may hold something encoded."""
    return [m.span() for m in _LONG_RUN.finditer(_one_byte_each(text).translate(_MARKS))]


def _in_runs(pattern: re.Pattern, text: str, runs: list[tuple[int, int]]) -> Iterator[re.Match]:
    """What a pattern for 19 or more characters of base64 or hex finds in the text."""
    for start, end in runs:
        yield from pattern.finditer(text, start, end)


def base_spans(text: str, runs: list[tuple[int, int]]) -> list[Span]:
    """Secrets by pattern alone."""
    found = [("assign", m.start(), m.end()) for m in _assignments(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in _in_runs(_HEX, text, runs)]


def _decode_base64(value: str) -> bytes | None:
    value = _BREAKS.sub("", value).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(value + "=" * (-len(value) % 4), validate=True)
    except binascii.Error:
        return None


def is_signed_token(value: str) -> bool:
    """A header with an algorithm and claims, both JSON objects."""
    try:
        header, claims = (json.loads(_decode_base64(part) or b"") for part in value.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _der_element(data: bytes, at: int, stop: int) -> tuple[int, int, int] | None:
    """Tag and content range of the DER element at ``at``."""
    if at + 2 > stop:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > stop:
            return None
        size, at = int.from_bytes(data[at : at + width]), at + width
    return (tag, at, at + size) if at + size <= stop else None


def is_der_key(data: bytes) -> bool:
    """A sequence that fills the data, whose parts fill it in turn and hold a number or a key's bits."""
    top = _der_element(data, 0, len(data))
    if not top or top[0] != 0x30 or top[2] != len(data):
        return False
    pending, numbers, parts = [top[1:]], False, 0
    while pending:
        at, stop = pending.pop()
        while at < stop:
            element = _der_element(data, at, stop)
            if not element:
                return False
            tag, inner, at = element
            parts += 1
            numbers |= tag in (0x02, 0x03, 0x04) and at - inner >= 16
            if tag & 0x20:
                pending.append((inner, at))
    return numbers and parts >= 2


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key, or a key type followed by length-prefixed fields up to the end."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4])
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-sha2-"))


def _structure(data: bytes | None) -> str | None:
    """What kind of secret the bytes are, if any."""
    if not data:
        return None
    if is_der_key(data):
        return "key"
    if is_ssh_key(data):
        return "ssh"
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return "text" if any(len(m[2]) >= 8 for m in _ASSIGN.finditer(text)) else None


def _starts_within(run: str) -> Iterator[int]:
    """Where an encoded secret may start in a run of base64 characters: at its start, or after a joint."""
    yield 0
    for m in _JOINTS.finditer(run):
        yield from range(m.start() + 1, m.end() + 1)


def _find_in_run(run: str) -> tuple[str, int] | None:
    """Kind and start of the first secret that reaches up to the end of a run of base64 characters.

    Starts that lie a multiple of four characters apart decode to the same bytes, so the run is
    decoded four times at most, and each start only looks at what its own bytes begin with.
    """
    whole = _structure(_decode_base64(run))
    if whole:
        return whole, 0
    decoded: dict[int, tuple[bytes, int, int]] = {}
    for start in _starts_within(run):
        phase = start % 4
        if phase not in decoded:
            data = _decode_base64(run[phase:]) or b""
            # the bytes from ``readable`` on are text, whose last assignment starts at ``last``
            tail = re.split("[\udc80-\udcff]", data.decode(errors="surrogateescape"))[-1]
            assigned = [m.start() for m in _ASSIGN.finditer(tail) if len(m[2]) >= 8]
            readable = len(data) - len(tail.encode())
            decoded[phase] = data, readable, readable + len(tail[: assigned[-1]].encode()) if assigned else -1
        data, readable, last = decoded[phase]
        at = (start - phase) // 4 * 3
        if readable <= at <= last:
            return "text", start
        if data[at : at + 1] == b"0":
            top = _der_element(data, at, len(data))
            if top and top[2] == len(data) and is_der_key(data[at:]):
                return "key", start
        elif data.startswith((b"openssh-key-v1\0", b"\0\0\0"), at) and is_ssh_key(data[at:]):
            return "ssh", start
    return None


def _signed_start(header: str) -> int | None:
    """Where a signed token's header starts in a run of its characters, which may begin with other words."""
    decoded: dict[int, str] = {}
    for m in re.finditer("eyJ", header):
        phase = m.start() % 4
        if phase not in decoded:
            # one character a byte, so that places in both agree; JSON's own signs are the same in either
            decoded[phase] = (_decode_base64(header[phase:]) or b"").decode("latin-1")
        at = (m.start() - phase) // 4 * 3
        if not _FIRST_KEY.match(decoded[phase], at):
            continue
        try:
            value, end = _JSON.raw_decode(decoded[phase], at)
        except (ValueError, RecursionError):
            continue
        if end == len(decoded[phase]) and isinstance(value, dict):
            return m.start()
    return None


def _confirmed_keys(text: str, runs: list[tuple[int, int]]) -> Iterator[Span]:
    """Keys over several lines: between BEGIN and END, or wrapped without them."""
    if "-----BEGIN" in text:
        for m in _BLOCK.finditer(text):
            kind = _structure(_decode_base64(m[1]))
            if kind:
                yield kind, m.start(), m.end()
    first_line = next((start for start, end in runs if end - start >= 60), len(text))
    for m in _WRAPPED.finditer(text, first_line):
        # what follows the full lines may be the key's rest or the next word
        for end in (m.end(), m.start(2)):
            value = text[m.start() : end].rstrip()
            kind = _structure(_decode_base64(value))
            if kind:
                yield kind, m.start(), m.start() + len(value)
                break


def confirmed_spans(text: str, runs: list[tuple[int, int]]) -> Iterator[Span]:
    """Secrets that their decoded structure confirms."""
    if "eyJ" in text:
        for m in _SIGNED.finditer(text):
            start = _signed_start(m[1])
            if start is not None and is_signed_token(m[0][start:]):
                yield "token", m.start() + start, m.end()
    covered: list[Span] = []
    for span in sorted(_confirmed_keys(text, runs), key=lambda s: (s[1], -s[2])):
        if not covered or span[1] >= covered[-1][2]:
            covered.append(span)
    yield from covered
    for pattern in (_BASE64, _HEX_ANY):
        before = 0
        for m in _in_runs(pattern, text, runs):
            while before < len(covered) and covered[before][2] <= m.start():
                before += 1
            if before < len(covered) and covered[before][1] <= m.start():
                continue
            if pattern is _BASE64:
                found = _find_in_run(m[1])
            else:
                kind = _structure(bytes.fromhex(m[1]))
                found = (kind, 0) if kind else None
            if found:
                yield found[0], m.start(1) + found[1], m.end()


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans by pattern alone, and all spans, each by start and then by kind."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    runs = _long_runs(text)
    base = sorted(base_spans(text, runs), key=order)
    return base, sorted({*base, *confirmed_spans(text, runs)}, key=order)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(column: pa.Array) -> list[pa.Array]:
    rows = []
    for text in column:
        base, spans = find_secrets(text.as_py() or "")
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
    columns = zip(*rows) if rows else [()] * len(_FIELDS)
    types = [pa.int64()] * 3 + [pa.string()] * 2
    return [pa.array(c, t) for c, t in zip(columns, types)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``; such columns are replaced.

    A span is ``kind:start:end``; ``base_sha256`` is the digest of those found by pattern alone.
    """
    return append_columns(docs, "text", _FIELDS, _scan)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
