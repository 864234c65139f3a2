"""A tokenizer compiled to a deterministic finite-state transducer that counts tokens.

The transducer reads a text character by character. Each transition carries the
change in the number of tokens: the sum along a text is the number of tokens
that the text has if it ends there.

Byte-pair encoding fits a finite state because of one property: a sequence of
tokens is the encoding of its text exactly if each two neighbours are the
encoding of theirs. So the last token of a prefix is the one suffix in the
vocabulary that goes with the last token before it, and a later token can only
begin where some suffix of the prefix begins a longer token. A state holds those
suffixes with the token before each of them.

States are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import re
from unicodedata import is_normalized

from tokenizers import Tokenizer

from supplyscore.llm.tokens import SHOWN_BYTES

#: How the tokenizer must cut normalised texts into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

#: Compiled states and counted words that a task keeps; beyond them it starts anew.
MOST_STATES, MOST_WORDS, LONGEST_KEPT = 200_000, 500_000, 64

#: Texts with these characters are left to the tokenizer's normalizer. Python
#: counts the first four as white space, and changes some of the others in
#: another way to lower case.
_UNUSUAL = re.compile("[\x1c-\x1f\u0250-\U0010ffff]")

CLOSED, LETTERS, OTHERS, APOSTROPHE, MAYBE_CONTRACTION = range(5)


class _State(dict):
    """Transitions of one state, by character: the next state and the change in tokens."""

    __slots__ = ("machine", "kind", "suffixes", "open_tokens", "read")

    def __missing__(self, char: str) -> tuple[_State, int]:
        found = self[char] = self.machine.compile(self, char)
        return found


class _Words(dict):
    """Tokens of words between white space, where the transducer is back at its start."""

    def __init__(self, machine: Transducer) -> None:
        super().__init__()
        self.machine = machine

    def __missing__(self, word: str) -> int:
        found = self.machine.run(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found


class Transducer:
    """Count tokens with a tokenizer given as the JSON text of its file.

    It must be a byte-level BPE tokenizer with word ends and ``WORD_PATTERN``.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        if WORD_PATTERN not in json.dumps(parts["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\"):
            raise ValueError("the tokenizer cuts words by another pattern")
        self._end = model["end_of_word_suffix"]
        self._ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self._tokens = set(model["vocab"])
        texts = {token.removesuffix(self._end) for token in self._tokens}
        self._beginnings = {text[:i] for text in texts for i in range(1, len(text))}
        self._edges: dict[int, dict[str, list]] = {0: {}, -1: {}}
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer, self._pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = sorted((re.escape(token["content"]) for token in parts["added_tokens"]), key=len, reverse=True)
        self._added = re.compile("|".join(added) or "(?!)")
        self._kinds: dict[str, int] = {}
        self._words = _Words(self)
        self._forget()

    def _forget(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state(CLOSED, (("", None, 0),), 0, "")

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if self._added.search(text):
            # A control token ends the word before it, as white space does.
            return len(self._added.findall(text)) + sum(map(self.count, self._added.split(text)))
        if _UNUSUAL.search(text) or not is_normalized("NFC", text):
            words = self._normalizer.normalize_str(text).split(" ")
        else:
            words = text.lower().split()
        if len(self._states) > MOST_STATES:
            self._forget()
        if len(self._words) > MOST_WORDS:
            self._words.clear()
        return sum(map(self._words.__getitem__, words))

    def run(self, word: str) -> int:
        """Run the transducer over normalised text."""
        state, total = self._start, 0
        for char in word:
            state, tokens = state[char]
            total += tokens
        return total

    def _state(self, kind: int, suffixes: tuple, open_tokens: int, read: str) -> _State:
        key = (kind, suffixes, open_tokens, read)
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = _State()
            state.machine, state.kind, state.suffixes, state.open_tokens, state.read = self, *key
        return state

    def _kind(self, char: str) -> int | None:
        """Whether a character belongs to letters, to others or (closed) stands alone; None for white space."""
        if char not in self._kinds:
            def words(text: str) -> int:
                return len(self._pre_tokenizer.pre_tokenize_str(text))

            kind = None if self._normalizer.normalize_str(char) == " " else LETTERS if words("a" + char) == 1 else OTHERS if words("." + char) == 1 else CLOSED
            self._kinds[char] = kind
        return self._kinds[char]

    def compile(self, state: _State, char: str) -> tuple[_State, int]:
        """The transition of ``state`` for ``char``."""
        kind = self._kind(char)
        if kind is None:
            return self._start, 0
        if state.read:
            whole = state.read + char
            if whole in CONTRACTIONS:
                # Takes back what was counted for the apostrophe, and for a letter after it.
                counted = sum(self._begin(OTHERS if c == "'" else LETTERS, c)[1] for c in state.read)
                return self._start, self._word(whole) - counted
            if state.kind == APOSTROPHE and any(c.startswith(whole) for c in CONTRACTIONS):
                begun, tokens = self._begin(LETTERS, char)
                return self._state(MAYBE_CONTRACTION, begun.suffixes, begun.open_tokens, whole), tokens
        running = {APOSTROPHE: OTHERS, MAYBE_CONTRACTION: LETTERS}.get(state.kind, state.kind)
        if running == kind != CLOSED:
            return self._extend(state, kind, char)
        if char == "'":
            begun, tokens = self._begin(OTHERS, char)
            return self._state(APOSTROPHE, begun.suffixes, begun.open_tokens, char), tokens
        begun, tokens = self._begin(kind, char)
        return (self._start if kind == CLOSED else begun), tokens

    def _begin(self, kind: int, char: str) -> tuple[_State, int]:
        return self._extend(self._start, kind, char)

    def _word(self, word: str) -> int:
        state, total = self._start, 0
        for char in word:
            state, tokens = self._extend(state, OTHERS, char)
            total += tokens
        return total

    def _extend(self, state: _State, kind: int, char: str) -> tuple[_State, int]:
        """Go on with the word of ``state``. ``suffixes`` holds (suffix, last token
        before it, tokens before it less those of the whole prefix)."""
        suffixes, more, last = state.suffixes, 0, 0
        for byte in char.encode().decode("latin-1").translate(SHOWN_BYTES):
            going_on, token = [], None
            for suffix, before, tokens in suffixes:
                longer = suffix + byte
                if token is None and longer in self._tokens and self._are_neighbours(before, longer):
                    token, grown = longer, tokens + 1
                if longer in self._beginnings:
                    going_on.append((longer, before, tokens))
            ended = next(
                tokens + 1 for suffix, before, tokens in suffixes
                if suffix + byte + self._end in self._tokens and self._are_neighbours(before, suffix + byte + self._end)
            )
            more += grown
            last = ended - grown
            suffixes = (*((suffix, before, tokens - grown) for suffix, before, tokens in going_on), ("", token, 0))
        return self._state(kind, suffixes, last, ""), more + last - state.open_tokens

    def _are_neighbours(self, before: str | None, token: str) -> bool:
        """Whether the text of two tokens is encoded as these two (or as ``token`` alone at the start of a word).

        Merges go by rank, so two parts on the two sides of the border merge if
        their merge comes before those that take the parts up on their own side.
        """
        left = self._edge(token, 0)
        if before is None or not left:
            return bool(left)
        rank = self._ranks.get
        for part, gone in self._edge(before, -1):
            for other, other_gone in left:
                merge = rank((part, other))
                if merge is not None and merge < gone and merge <= other_gone:
                    return False
        return True

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand first (``side`` 0) or last (-1) while ``token`` is put together,
        each with the rank of the merge that takes it up; empty if its text is encoded otherwise."""
        found = self._edges[side].get(token)
        if found is None:
            parts, found = list(token.removesuffix(self._end)), []
            if token.endswith(self._end):
                parts[-1] += self._end
            while len(parts) > 1:
                rank, i = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self._ranks):
                    break
                if i == (len(parts) - 2 if side else 0):
                    found.append((parts[side], rank))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            found = [*found, (token, float("inf"))] if len(parts) == 1 else []
            self._edges[side][token] = found
        return found
