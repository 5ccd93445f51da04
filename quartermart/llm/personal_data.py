"""Find and mask personal data, also where it is written to escape detection.

Email addresses, IP addresses, card numbers and phone numbers are first searched in
the text as it stands. Then small transducers rewrite the usual disguises: look-alike
letters and full-width forms, invisible characters, digits spelled as words, and
signs in brackets or written as "at", "dot", "dash" and "plus". They remember where every written character
came from, so that what is found in the rewritten text is reported as a span of the
original one. Spans count characters, with the end not included.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9"}
_WORD = "|".join(_DIGITS)
_SIGNS = {"at": "@", "dot": ".", "dash": "-", "plus": "+"}
#: Spaces before a sign, tried only from the first one, so that long runs are read once.
_LEAD = r"(?:(?<![ ])[ ]++)"
_BRACKETED = _LEAD + r"?[\[({{<][ ]*+(?:{0})[ ]*+[\])}}>][ ]*+"
#: Signs inside numbers, in brackets or as words.
_NUMBER_DOT = _BRACKETED.format(r"dot|\.") + rf"|{_LEAD}?dot(?![a-z])[ ]*+"
_NUMBER_DASH = _BRACKETED.format("dash|-") + rf"|{_LEAD}?dash(?![a-z])[ ]*+"
_PLUS = r"[\[({<][ ]*(?:plus|\+)[ ]*[\])}>][ ]*|(?<![a-z])plus[ -]+"
_NUMBER = rf"(?:[0-9]++|(?:{_WORD})(?![a-z]))"
#: Two or more numbers in a row, in digits or words, perhaps after a plus.
_SPELLED = re.compile(rf"(?ai)(?:{_PLUS}|(?<![a-z0-9])(?=[0-9zotfsen])){_NUMBER}"
                      rf"(?:(?:{_NUMBER_DOT}|{_NUMBER_DASH}|[ ().,-]*+){_NUMBER})++")
#: Spelled digits that follow each other are one number.
_SPELLED_PART = re.compile(rf"(?ai)(?P<dot>{_NUMBER_DOT})|(?P<dash>{_NUMBER_DASH})|(?P<plus>{_PLUS})"
                           rf"|(?P<digit>{_WORD})(?:[ ,-]+(?=(?:{_WORD})(?![a-z])))?")
_SPELLED_HINT = re.compile(r"[\[({<][ ]*[.+-][ ]*[\])}>]")
_DOT = _BRACKETED.format(r"dot|\.") + rf"|{_LEAD}dot[ ]++"
#: A bare "at" counts only before a host that spells out a dot, since it is a common word.
_AT = _BRACKETED.format("at|@") + rf"|{_LEAD}at[ ]++(?=[a-z0-9-]++(?:\.[a-z0-9-]++)*+(?:{_DOT})[a-z0-9])"
#: At host dot top, with any of the signs written as words or in brackets.
_WORDED_HOST = re.compile(rf"(?ai)(?:@|{_AT})[a-z0-9-]++(?:(?:\.|{_DOT})[a-z0-9-]++)+")
_WORDED_DOT = re.compile(rf"(?ai){_DOT}")
_WORDED_PART = re.compile(rf"(?ai)(?P<at>{_AT})|(?P<dot>{_DOT})")

#: Cyrillic and Greek letters that look like Latin ones.
_LOOK_ALIKE = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαοριυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhlABEKMHOPCTXIJSaopiuABEZHIKMNOPTYX", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_UNUSUAL = re.compile(f"[{''.join(_LOOK_ALIKE)}{_INVISIBLE}٠-٩۰-۹！-～"
                      "\U0001d7ce-\U0001d7ff]")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses around every @: what may stand before it is read backwards, so that
    long texts without an @ cost nothing."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            free = match.end()
    return found


def plain_spans(text: str) -> list[Span]:
    """Identifiers in a text as it stands, by start and then by kind."""
    found = _emails(text) if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


class _Rewritten:
    """A text under rewriting, with the source span of every character."""

    def __init__(self, text: str):
        self.text = text
        self.begin, self.end = list(range(len(text))), list(range(1, len(text) + 1))

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Apply sorted changes (start, end, new text); new characters stand for the whole change."""
        text, begin, end, at = [], [], [], 0
        for start, stop, new in [*changes, (len(self.text), len(self.text), "")]:
            text.append(self.text[at:start] + new)
            begin += self.begin[at:start]
            end += self.end[at:start]
            if new:
                begin += [self.begin[start]] * len(new)
                end += [self.end[stop - 1]] * len(new)
            at = stop
        self.text, self.begin, self.end = "".join(text), begin, end


def _worded_addresses(text: str) -> list[tuple[int, int]]:
    """Spans of addresses with disguised signs. Their names are read backwards from the
    host, a part and a dot at a time, so that no chain of words is read twice."""
    hosts = [match.span() for match in _WORDED_HOST.finditer(text)]
    if not hosts:
        return []
    dots = {match.end(): match.start() for match in _WORDED_DOT.finditer(text)}
    found, free = [], 0
    for at, end in hosts:
        start, part = at, at
        while part > free:
            begin = part
            while begin > free and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin == part:
                break
            start, part = begin, dots.get(begin, 0)
        if start < at:
            found.append((start, end))
            free = end
    return found


def _usual(character: str) -> str:
    if character in _INVISIBLE:
        return ""
    return _LOOK_ALIKE.get(character) or unicodedata.normalize("NFKC", character).translate(
        {ord(character): str(unicodedata.digit(character, "")) or character})


def _undisguise(text: str) -> _Rewritten | None:
    """The text without disguises, or None when it has none."""
    rewritten = _Rewritten(text) if not text.isascii() and _UNUSUAL.search(text) else None
    if rewritten:
        rewritten.replace([(*m.span(), _usual(m[0])) for m in _UNUSUAL.finditer(text)])
        text = rewritten.text
    lower = text.lower()
    steps = []
    if any(word in lower for word in (*_DIGITS, "dot", "dash", "plus")) or _SPELLED_HINT.search(text):
        steps.append((lambda t: (m.span() for m in _SPELLED.finditer(t)), _SPELLED_PART, lambda m: _DIGITS[m["digit"].lower()] if m["digit"] else _SIGNS[m.lastgroup]))
    if ("at" in lower or "@" in text) and ("dot" in lower or "." in text):
        steps.append((_worded_addresses, _WORDED_PART, lambda m: _SIGNS[m.lastgroup]))
    for whole, part, sign in steps:
        changes = [(*m.span(), sign(m)) for span in whole(text) for m in part.finditer(text, *span)]
        if changes:
            rewritten = rewritten or _Rewritten(text)
            rewritten.replace(changes)
            text = rewritten.text
    return rewritten


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of every identifier. A disguised one is reported
    only where no plain one was found."""
    plain = plain_spans(text or "")
    found = [(*span, False) for span in plain]
    rewritten = _undisguise(text) if text else None
    if rewritten:
        starts, ends = [start for _, start, _ in plain], list(accumulate((end for *_, end in plain), max))
        for kind, start, end in plain_spans(rewritten.text):
            start, end = rewritten.begin[start], rewritten.end[end - 1]
            before = bisect_left(starts, end)
            if not before or ends[before - 1] <= start:
                found.append((kind, start, end, True))
    return sorted(found, key=_order)


def mask(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind, such as `[EMAIL]`."""
    parts, at = [], 0
    for kind, start, end, _ in personal_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `personal_data` to every row: an array of (kind, start, end, disguised).

    The array is empty for a NULL or empty text. Rows and other columns stay as they
    are, repeated rows included.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,disguised:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        names = struct.names
        return pa.array([[dict(zip(names, span, strict=True)) for span in personal_spans(t.as_py())] for t in texts],
                        pa.list_(struct))

    return docs.withColumn("personal_data", spans(F.col(text_column)))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every identifier in the text column by its kind; NULL stays NULL."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text_column, masked(F.col(text_column)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: the number of plain identifiers of each kind,
    a checksum of their spans, and all spans, disguised ones included."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    plain = F.filter("personal_data", lambda s: ~s["disguised"])

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"),
                        written(F.col("personal_data")).alias("spans"))
