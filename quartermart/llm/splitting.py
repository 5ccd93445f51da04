"""Split texts of any length into terms or words, a part of the text at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes split at a time: bounds the working memory for long texts.
PART_BYTES = 1 << 20


def _byte_table(separators) -> bytes:
    """Lower-cases A-Z and turns every separator into a space."""
    return bytes(32 if c in separators else c + 32 if 65 <= c <= 90 else c for c in range(256))


#: White space parts words.
WORDS = _byte_table({9, 10, 11, 12, 13, 32})
#: Every ASCII character other than a letter or digit parts terms.
TERMS = _byte_table({c for c in range(128) if not chr(c).isalnum()})


def word_lists(text: bytes | str | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, as one list for each part of it."""
    raw = (text.encode("utf-8", "replace") if isinstance(text, str) else text or b"").translate(table)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + PART_BYTES)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end
