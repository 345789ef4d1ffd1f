"""Words of a text as runs of letters, for the operators that look at words only."""

from __future__ import annotations

import re

#: Keeps a-z and non-ASCII characters; everything else becomes a space.
_LETTER_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else 32 for b in range(256))
WORD = re.compile("[a-z\x80-\U0010ffff]+")


def lowered(text: str | None) -> str:
    """``text`` in lower case with every character at its old place."""
    text = text or ""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def letter_words(low: str) -> list[bytes]:
    """The words of a lower-cased text as UTF-8, the same that ``WORD`` finds."""
    return low.encode().translate(_LETTER_BYTES).split()
