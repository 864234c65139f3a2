"""Exact token ids of whole texts, with each distinct word encoded once.

A byte-level BPE tokenizer never joins a character with white space after it,
nor a letter with a later character that is none. Texts are cut there, and a
Python worker remembers the ids of the words it has met, from one task to the
next; natural text repeats most of them. The ids are those that the tokenizer gives for the text as a whole. A text
with the string of an added token, such as a control token, is left to the
tokenizer, which gives that string its own id.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

#: A Latin word with the white space before it, any other run up to the next
#: white space, or white space at the end. Tokenizers do not count U+001C to
#: U+001F as white space. Letters are cut off only before an ASCII character or
#: the end, as many other characters are letters or marks of the same word.
_PIECES = re.compile(
    r"[^\S\x1c-\x1f]*(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?![^\x00-\x7f])|[\S\x1c-\x1f]+)"
    r"|[^\S\x1c-\x1f]+"
)

#: Words that a worker remembers twice over: those met lately and those before.
MOST_WORDS = 500_000

#: Id that marks the end of a document.
END_ID = 0


def _shown_bytes() -> dict[int, str]:
    """How byte-level tokenizers write bytes: printable ones as they are in
    Latin-1, the others, in order, as the characters from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


#: Translates Latin-1 text to the characters that stand for its bytes.
SHOWN_BYTES = _shown_bytes()


class _Words(dict):
    """Ids, as little-endian 32-bit integers, of each piece of text asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        # These are asked for once, as each access makes a new object.
        self.normalizer, self.pre_tokenizer, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        # How the model sees " Ab": letters are looked up directly in that form.
        tried = " Ab"
        if self.normalizer is not None:
            tried = self.normalizer.normalize_str(tried)
        seen = [shown for shown, _ in self.pre_tokenizer.pre_tokenize_str(tried)]
        self.lower = seen[-1].endswith("ab")
        self.lead = seen[0][:-2] if len(seen) == 1 and seen[0][-2:] in ("ab", "Ab") else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            word = piece[1:]
            if self.lead is None or piece[0] != " " or not word.isalpha() or max(word) >= "\u0250":
                plain = piece if self.normalizer is None else self.normalizer.normalize_str(piece)
                found = b"".join(self._ids(shown) for shown, _ in self.pre_tokenizer.pre_tokenize_str(plain))
            elif self.lower and word != word.lower():
                found = self[" " + word.lower()]
            else:
                found = self._ids(self.lead + (word if word.isascii() else word.encode().decode("latin-1").translate(SHOWN_BYTES)))
        self[piece] = found
        return found

    def _ids(self, shown: str) -> bytes:
        ids = [x.id for x in self.model.tokenize(shown)]
        return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encode texts with a tokenizer given as the JSON text of its file."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = _tokenizer(definition)
        self._words = _words(definition)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` and the end id, 4 little-endian bytes each; null is empty."""
        text = text or ""
        if any(token in text for token in self._added):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids) + 1}I", *ids, END_ID)
        return b"".join(map(self._words.__getitem__, _PIECES.findall(text))) + END_ID.to_bytes(4, "little")


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)
def _words(definition: str) -> _Words:
    return _Words(_tokenizer(definition))


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file, for tasks on machines without the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
