"""Finds personal data by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds at-signs, plus signs,
colons, digits, the ``://`` of addresses and cue words such as ``password``. A parser
of its own expands each anchor to the span it belongs to and validates it.
Every parser reads on from its last span, so the work is linear in the text.

Kinds, in the order in which spans of one start are listed:

* ``email``, ``ip``, ``card`` (12 to 19 digits with a Luhn check digit) and
  ``phone`` (international, 9 to 15 digits);
* ``login``: user and password in front of a host in an address;
* ``iban``: an account number after the cue ``IBAN`` whose check digits hold;
* ``secret``: a key, bearer token or password given after its cue; a password
  without quotes has a digit or a sign, which tells it from a word of the
  sentence. Also a whole block with a private key;
* ``national_id``: a social security number with hyphens, in the ranges in use;
* ``local_phone``: ten digits with the area in brackets;
* ``ipv6``: an address of version 6 with two groups or more.

Spans are in code points, the end exclusive; those of one kind don't overlap.
A null or empty text has none. Rows are searched one by one, so repeated rows
and keys repeat in the result; a table without rows gives none.
"""

from __future__ import annotations

import ipaddress
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidemark.llm.texts import map_texts, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "secret", "national_id", "local_phone", "ipv6")

DIGITS = frozenset("0123456789")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#\"'<>]++:[^\s/@?#\"'<>]++(?=@)")
# Length of an account number by its country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
LISTED = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
ACCOUNT = "|".join(
    [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()]
    + [rf"(?!{LISTED})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"]
)
# A few words such as "No.:" may stand between the cue and the number.
IBAN = re.compile(rf"(?s:.{{0,24}}?)({ACCOUNT})(?![A-Za-z0-9])")
SECRET = re.compile(r"""(?:[_ -]?(?:key|Key|KEY))?["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_+/=-]{16,})""")
# In quotes a password is all that they hold; else it ends before a blank or the sentence's last signs.
PASSWORD = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}(?:"([^"\n]{4,128})"|'([^'\n]{4,128})'|["']?([^\s"'<>]{3,}[^\s"'<>.,;:)\]}]))""")
PASSWORD_SIGNS = frozenset("0123456789!@#$%^&*+=?~")
SECRET_CUES = ("token", "secret", "api_key", "apikey", "access_key")
PASSWORD_CUES = ("password", "passwd", "pwd")
BEARER = re.compile(r"\s{1,3}([A-Za-z0-9._~+/=-]{16,})")
KEY_BLOCK = re.compile(r"(?:[A-Z0-9]{1,12} ){0,3}PRIVATE KEY-----")
NATIONAL_ID = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"[0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])")
HEX = "0123456789ABCDEFabcdef"
IPV6 = re.compile(r"[0-9A-Fa-f:]++(?:(?:\.[0-9]{1,3}){3})?")


def at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_holds(account: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, letters counting from 10."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def is_ipv6(address: str) -> bool:
    """Whether text is an address with two groups or more and a digit, unlike names such as ``a::b``."""
    if not 7 <= len(address) <= 45 or DIGITS.isdisjoint(address) or sum(map(bool, address.split(":"))) < 2:
        return False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


class Finder:
    """Finds the spans in texts."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for anchor in ("@", "+", ":", "://", "-----BEGIN ", *"0123456789"):
            self.anchors.add_word(anchor, anchor)
        for anchor, cues in (("iban", ("iban",)), ("secret", SECRET_CUES), ("password", PASSWORD_CUES), ("bearer", ("bearer",))):
            for cue in cues:
                for spelling in {cue, cue.upper(), cue.capitalize()}:
                    self.anchors.add_word(spelling, anchor)
        self.anchors.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) by start, then kind."""
        found: list[tuple[int, int, int]] = []
        past = dict.fromkeys((*KINDS, "number", "key block"), 0)

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            """Goes on after a match, and keeps it if it is valid."""
            past[kind] = end
            if valid:
                found.append((start, KINDS.index(kind), end))

        for last, anchor in self.anchors.iter(text):
            after = last + 1
            if anchor.isdigit():
                if last >= past["number"]:
                    # A new run of digits: an ip can only start here.
                    past["number"] = after
                    while text[past["number"] : past["number"] + 1] in DIGITS:
                        past["number"] += 1
                    if last >= past["ip"] and (m := IP.match(text, last)):
                        take("ip", last, m.end(), all(at_most_255(p) for p in m[0].split(".")))
                    before = text[last - 1 : last]
                    if before == "(" and last > past["phone"] and (m := LOCAL_PHONE.match(text, last)):
                        take("local_phone", last - 1, m.end(), True)
                    elif before != "-" and (m := NATIONAL_ID.match(text, last)):
                        take("national_id", last, m.end(), True)
                if last >= past["card"]:
                    if m := CARD.match(text, last):
                        digits = m[0].replace(" ", "").replace("-", "")
                        take("card", last, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
            elif anchor == "@":
                local = text[past["email"] : last]
                start = past["email"] + len(local.rstrip(LOCAL_PART))
                if start < last and (m := DOMAIN.match(text, after)):
                    take("email", start, m.end(), True)
                else:
                    past["email"] = after
            elif anchor == "+":
                if last >= past["phone"] and (m := PHONE.match(text, last)):
                    take("phone", last, m.end(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
            elif anchor == ":":
                if last >= past["ipv6"]:
                    group = text[max(past["ipv6"], last - 4) : last]
                    start = last - len(group) + len(group.rstrip(HEX))
                    end = IPV6.match(text, start).end()
                    past["ipv6"] = end
                    # A single colon at the end belongs to the sentence.
                    if text[end - 1] == ":" != text[end - 2]:
                        end -= 1
                    alone = not text[max(start - 1, 0) : start].isalnum() and not text[end : end + 1].isalnum()
                    if alone and is_ipv6(text[start:end]):
                        found.append((start, KINDS.index("ipv6"), end))
            elif anchor == "-----BEGIN ":
                if after >= past["key block"] and (m := KEY_BLOCK.match(text, after)):
                    close = text.find("-----END ", m.end())
                    last_line = KEY_BLOCK.match(text, close + 9) if close >= 0 else None
                    # Without an end, no later block has one either.
                    past["key block"] = len(text) if close < 0 else close
                    if last_line:
                        take("secret", last - 10, last_line.end(), True)
            elif anchor == "bearer":
                if after >= past["secret"] and (m := BEARER.match(text, after)):
                    take("secret", m.start(1), m.end(1), not DIGITS.isdisjoint(m[1]))
            elif anchor == "://":
                if after >= past["login"] and (m := LOGIN.match(text, after)):
                    take("login", after, m.end(), True)
            elif anchor == "iban":
                if after >= past["iban"] and (m := IBAN.match(text, after)):
                    take("iban", m.start(1), m.end(1), iban_holds(m[1].replace(" ", "")))
            elif anchor == "password":
                if after >= past["secret"] and (m := PASSWORD.match(text, after)):
                    take("secret", *m.span(m.lastindex), m.lastindex < 3 or not PASSWORD_SIGNS.isdisjoint(m[3]))
            elif after >= past["secret"] and (m := SECRET.match(text, after)):
                take("secret", m.start(1), m.end(1), any(c in DIGITS for c in m[1]))
        return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``spans``, an array of (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def build():
        finder = Finder()
        return lambda texts: [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in finder.find(t)] for t in texts], kind)]

    return map_texts(documents, key, text, build, [StructField("spans", SPANS)])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document's personal data: counts of the four basic kinds, their digest, and all spans."""
    found = find_personal_data(read_table(spark, base, "documents", "doc_id", "text"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(spans_text(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )
