"""Token ids of many texts by a tokenizer file.

Merging pairs is the slow part of byte-pair encoding and most words of a
corpus repeat, so the ids of each word are kept.  This gives the ids of
the whole text for tokenizers that split at white space and between letters
and punctuation before merging: texts are cut only in front of a single
space between two words, around runs of white space, and between a Latin
letter and ASCII punctuation, where such tokenizers always cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

#: Characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Latin letters but U+0130, whose lower case ends in a combining mark.
LETTER = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u012f\\u0131-\\u024f"
WORDS = re.compile(f" ?[{LETTER}]+(?=[!-/:-@[-`{{-~{SPACE}]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LATIN_WORD = re.compile(f" ?[{LETTER}]+")
BETWEEN_WORDS = re.compile(f"[^{SPACE}](?= [^{SPACE}])")
#: Longest stretch of text, in characters, whose words are held at once.
STRETCH = 1 << 20
#: What a kept word takes besides its characters and ids.
ENTRY_BYTES = 150


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR).

    The driver reads the file, so executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The contents of a SentencePiece model in ``folder`` (default: $TOKENIZER_DIR), read by the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _stretches(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > STRETCH and (cut := BETWEEN_WORDS.search(text, start + STRETCH)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class KnownWords(dict):
    """The ids of words, as bytes; a word is encoded when it is first asked for.

    They take at most about ``max_bytes``; frequent words come early, so later
    ones are encoded anew each time without much loss.
    """

    def __init__(self, tokenizer, max_bytes: int):
        super().__init__()
        self.encode, self.merge, self.free = tokenizer.encode, tokenizer.model.tokenize, max_bytes
        self.written = self._written_letters(tokenizer)

    @staticmethod
    def _written_letters(tokenizer) -> dict[int, str]:
        """How the model is given each Latin letter and the space before a word; empty if words do not reach it in one piece."""
        def pieces(text: str) -> list[str]:
            text = text if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str(text)
            return [] if tokenizer.pre_tokenizer is None else [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        letters = re.findall(f"[{LETTER}]", "".join(map(chr, range(0x250))))
        written = {ord(letter): "".join(pieces(letter)) for letter in letters}
        word = "".join(written.values())
        whole = pieces(" " + "".join(letters))
        return written | {ord(" "): whole[0].removesuffix(word)} if len(whole) == 1 and whole[0].endswith(word) else {}

    def __missing__(self, word: str) -> bytes:
        if self.written and LATIN_WORD.fullmatch(word):  # one piece: straight to the merges
            ids = [token.id for token in self.merge(word.translate(self.written))]
        else:
            ids = self.encode(word, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if self.free > 0:
            self[word] = found
            self.free -= len(word) + len(found) + ENTRY_BYTES
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Strings of special tokens in a text count as ordinary text.  The
    words of a worker are kept in at most ``max_bytes``.
    """

    def __init__(self, contents: str, max_bytes: int = 40 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(contents)
        tokenizer.encode_special_tokens = True
        self.known = KnownWords(tokenizer, max_bytes)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as bytes."""
        known = self.known
        return b"".join([b"".join([known[word] for word in WORDS.findall(part)]) for part in _stretches(text)])


_encoders: dict[str, Encoder] = {}


def encoder(contents: str) -> Encoder:
    """The encoder of this Python worker, with the words that its earlier tasks have met."""
    if contents not in _encoders:
        _encoders.clear()
        _encoders[contents] = Encoder(contents)
    return _encoders[contents]
