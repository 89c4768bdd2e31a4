"""Personal data in texts by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
``://`` and cues such as ``IBAN``.  From each anchor a small parser reads to
both sides, as far as the kind of data allows, and checks what it has read.

========  ==================================================================
email     local part, at-sign, and a domain with a dot
ip        four numbers of at most 255 with dots between
card      13 to 19 digits, single spaces or hyphens between, with a Luhn digit
phone     plus sign and 9 to 15 digits with common separators
account   after a cue and up to three words: an IBAN with right check digits,
          as long as its country has them, or an American social security number
login     user name (and password) in a web address
========  ==================================================================

Per kind, spans don't overlap, the leftmost counts, and a span that fails its
check uses up its text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.tables import table
from fareline.llm.text_spans import Span, as_text, count_of, find_spans

KINDS = ("email", "ip", "card", "phone", "account", "login")
BASE_KINDS = KINDS[:4]
_CUES = ("iban", "ssn", "social security")
_DIGITS = frozenset("0123456789")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"([A-Za-z0-9._~%!$&'*+,;=-]+(?::[^\s/@:]*)?)@[A-Za-z0-9]")
#: What may stand between a cue and its number, such as ``number is:``.
_GAP = r"\W{0,4}(?:[^\W\d_]{1,12}\W{1,4}){0,3}"
#: Characters of an IBAN by country.
_IBAN_SIZES = {country: int(size) for size, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA",
    "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV",
    "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
_IBAN_START = re.compile(_GAP + r"(?=([A-Za-z]{2})[0-9]{2})")
_IBANS = {size: re.compile(r"([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){%d})(?![A-Za-z0-9])" % (size - 4)) for size in set(_IBAN_SIZES.values())}
_OTHER_IBAN = re.compile(r"([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(_GAP + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])")


def luhn_valid(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_valid(text: str) -> bool:
    text = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _iban(text: str, at: int) -> re.Match | None:
    """The IBAN that follows a cue which ends at ``at``."""
    if start := _IBAN_START.match(text, at):
        m = _IBANS.get(_IBAN_SIZES.get(start[1].upper()), _OTHER_IBAN).match(text, start.end())
        return m if m and iban_valid(m[1]) else None
    return None


def _ip_valid(text: str) -> bool:
    return all(len(part := number.lstrip("0")) <= 3 and int(part or 0) <= 255 for number in text.split("."))


def _card_valid(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn_valid(digits)


def personal_data_finder() -> Callable[[bytes], list[Span]]:
    anchors = ahocorasick.Automaton()
    for digit in _DIGITS:
        anchors.add_word(digit, "digit")
    for text, kind in (("@", "@"), ("+", "+"), ("://", "login")):
        anchors.add_word(text, kind)
    for cue in _CUES:
        for text in (cue, cue.upper(), cue.capitalize(), cue.title()):
            anchors.add_word(text, "account")
    anchors.make_automaton()

    def find(utf8: bytes) -> list[Span]:
        text, found = utf8.decode(), []
        free, last_at, run_end = dict.fromkeys(KINDS, 0), -1, -2

        def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
            free[kind] = end
            if valid:
                found.append((kind, start, end))

        for end, anchor in anchors.iter(text):
            if anchor == "digit":
                # Numbers are read from their first digit.
                first, run_end = end != run_end + 1, end
                if first:
                    if end >= free["card"] and (m := _CARD.match(text, end)):
                        keep("card", end, m.end(), _card_valid(m[0]))
                    if end >= free["ip"] and (m := _IP.match(text, end)):
                        keep("ip", end, m.end(), _ip_valid(m[0]))
            elif anchor == "@":
                low = max(last_at + 1, free["email"])
                start, last_at = low + len(text[low:end].rstrip(_LOCAL)), end
                if start < end and (m := _DOMAIN.match(text, end + 1)):
                    keep("email", start, m.end())
            elif anchor == "+":
                if end >= free["phone"] and (m := _PHONE.match(text, end)):
                    keep("phone", end, m.end(), 9 <= sum(c in _DIGITS for c in m[0]) <= 15)
            elif anchor == "login":
                if m := _LOGIN.match(text, end + 1):
                    keep("login", m.start(1), m.end(1))
            elif end >= free["account"]:
                if (m := _iban(text, end + 1)) or (m := _SSN.match(text, end + 1)):
                    keep("account", m.start(1), m.end(1))
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with its ``spans`` by kind, then start."""
    return find_spans(documents, personal_data_finder)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", *(count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(as_text(BASE_KINDS), 256).alias("base_sha256"), as_text().alias("spans"))
