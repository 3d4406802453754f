"""Words of whole texts, read as bytes inside tasks.

Only A-Z are lower-cased and every character beyond ASCII belongs to a word, so
UTF-8 bytes can be looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"

# Bytes cut into words at once, so that a very long text needs no list of all its words.
PIECE_BYTES = 1 << 20


def word_bytes(ascii_part: bytes) -> bytes:
    """A table for bytes.translate: lower case, and a space for all that no word holds."""
    kept = set(ascii_part) | set(range(128, 256))
    return bytes(low if (low := bytes([b]).lower()[0]) in kept else 32 for b in range(256))


def pieces(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a list for each piece of it; none for null."""
    text = (text or b"").translate(table)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
