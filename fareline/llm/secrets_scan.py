"""Credentials in texts: keyword prefilter, anchored patterns, checksums.

One Aho-Corasick pass over the text in lower case finds keywords; only there
are patterns tried.  Hexadecimal keys have no keyword: any run of 24 characters
covers four places in a row of every sixth, so those are looked at first.

========  ==================================================================
assign    a name such as ``password`` or ``api_key`` set to 6 characters or more
access    ``AKIA`` and capitals or digits, 20 characters or more
hex       24 lower-case hexadecimal digits or more
checked   a token of a code host or package registry whose last six characters
          are the right CRC-32 of those before
========  ==================================================================

Per kind, spans don't overlap, the leftmost counts, and a span that fails its
check uses up its text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.tables import table
from fareline.llm.text_spans import Span, as_text, count_of, find_spans

KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_CHECKED = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_HEX, _HEX_SAMPLE = re.compile("[0-9a-f]{24,}"), re.compile("[0-9a-f]{4,}")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(entropy: str) -> str:
    """CRC-32 of the token's random part as six base-62 digits."""
    value, digits = zlib.crc32(entropy.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def secrets_finder() -> Callable[[bytes], list[Span]]:
    keywords = ahocorasick.Automaton()
    for kind, words in (("assign", _NAMES), ("access", ("akia",)), ("checked", _PREFIXES)):
        for word in words:
            keywords.add_word(word, (kind, len(word)))
    keywords.make_automaton()
    patterns = {
        "assign": (_ASSIGN, lambda m: len(m[1]) >= 6),
        "access": (_ACCESS, lambda m: len(m[0]) >= 20),
        "checked": (_CHECKED, lambda m: token_checksum(m[1]) == m[2]),
    }

    def find(utf8: bytes) -> list[Span]:
        text, found, free = utf8.decode(), [], dict.fromkeys(KINDS, 0)
        # Lower case of ASCII letters only keeps every character in its place.
        for last, (kind, size) in keywords.iter(utf8.lower().decode()):
            start = last - size + 1
            pattern, valid = patterns[kind]
            if start >= free[kind] and (m := pattern.match(text, start)):
                free[kind] = m.end()
                if valid(m):
                    found.append((kind, start, m.end()))
        for sample in _HEX_SAMPLE.finditer(text[5::6]):
            found += (("hex", *m.span()) for m in _HEX.finditer(text, 6 * sample.start(), 6 * sample.end() + 5))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    return find


def find_secrets(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with its ``spans`` by start, then kind."""
    return find_spans(documents, secrets_finder)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", *(count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(as_text(BASE_KINDS), 256).alias("base_sha256"), as_text().alias("spans"))
