"""Words of a text as bytes, for operators that count them in Python tasks."""

from __future__ import annotations

#: A-Z to a-z; what is neither digit, ASCII letter nor beyond ASCII to a space.
PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII, in order; none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, in order, A-Z lower-cased; none for NULL."""
    return (text or "").encode("utf-8", "replace").lower().split()
