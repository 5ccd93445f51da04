"""Identifiers found by plain patterns, and the time that odd long texts take. All
identifiers here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from quartermart.llm import personal_data

PLAIN = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return True


def test_plain_identifiers_match_their_patterns():
    draw = random.Random(8)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "1", "25", "255", "300", ".", ".", "-", " ", "+", "(", ")", "a", "b_c", "@",
             "@", "x.org", "+49 151 234 567 89", "192.168.1.1", "é", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        expected = {(kind, *m.span()) for kind, pattern in PLAIN for m in re.finditer(pattern, text) if _valid(kind, m[0])}
        assert set(personal_data.plain_spans(text)) == expected, text
        assert expected <= {span[:3] for span in personal_data.personal_spans(text)}, text


@pytest.mark.parametrize("text", [
    "one 1" + " " * 1_000_000 + "2 dot", "a@b " + "a dot " * 170_000, "a at " * 200_000, "a dot " * 170_000 + "b at c dot d",
    "a(" + " " * 1_000_000, "a@b.de one dot two " * 50_000, "1 dot " * 170_000], ids=range(7))
def test_long_odd_texts_take_seconds(text):
    start = time.process_time()
    personal_data.mask(text)
    assert time.process_time() - start < 20
