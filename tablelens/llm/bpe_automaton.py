"""Byte-pair encoding of words by an automaton over tokens.

Byte-pair encoding joins neighbouring symbols by an ordered list of merges.
Applying the list step by step costs a pass over the word per merge. Here
the merges are compiled, in order, into a deterministic automaton whose arcs
are labelled with tokens and which accepts just the token sequences that the
merges produce. Each merge ``u v -> w`` adds one gadget: an arc ``w``
wherever ``u`` then ``v`` could be read, leading on as after ``v``, and the
arc ``v`` taken away after ``u``.

All arcs with one label lead to one state, so a state is named by the token
read last. States share what they inherit: a state only stores the arcs
taken from it, and an arc's presence follows from those of the parts of its
label (:meth:`TokenAutomaton.arc`); arcs once looked up stay in a table.

Each prefix of a word is spelled by exactly one accepted path. Encoding
walks the word once and extends the paths; decoding reads off the labels.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelens.llm.token_bytes import BYTES, PieceMemory, as_bytes

#: The white space that the split pattern leaves out.
WHITE_SPACE = regex.compile(r"[^\s]+").findall
NONE = np.empty(0, np.int32)


#: The same character as the last of a word.
LAST = {c: chr(0xE000 + i) for i, c in enumerate(BYTES)}


class TokenAutomaton:
    """The automaton of a list of merges over tokens numbered by ``vocabulary``."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.born: dict[int, int] = {}  # the merge that made a token; symbols have none
        self.taken: dict[tuple[int, int], int] = {}  # (state, arc) -> the merge that took the arc away
        self.table: dict[tuple[int, int], bool] = {}
        for step, (u, v) in enumerate(merges, 1):
            a, b, w = vocabulary[u], vocabulary[v], vocabulary[u + v]
            if w in self.born or not self._arc(a, b, step - 1):
                continue  # the pair never occurs by then
            self.left[w], self.right[w], self.born[w] = a, b, step
            self.taken[a, b] = step
        self.last = len(self.born) and max(self.born.values())
        self.ids = {t: i for t, i in vocabulary.items() if len(t) == 1 or i in self.born}
        self.lengths = {i: len(t) for t, i in self.ids.items()}
        self.starts = ahocorasick.Automaton()  # used as a prefix tree only
        for t, i in self.ids.items():
            self.starts.add_word(t, i)
        # Token -> the longest shorter token that it starts with.
        self.shorter = {i: self._longest(t[:-1]) for t, i in self.ids.items()}

    def _longest(self, text: str) -> int | None:
        """The longest token that ``text`` starts with."""
        for end in range(self.starts.longest_prefix(text), 0, -1):
            if (token := self.ids.get(text[:end])) is not None:
                return token
        return None

    def _arc(self, state: int, label: int, step: int) -> bool:
        """Has ``state`` an arc ``label`` after the first ``step`` merges?"""
        born = self.born.get
        while True:
            if self.taken.get((state, label), step + 1) <= step:
                return False
            made, since = born(label, 0), born(state, 0)
            if not made and not since:
                return True
            if made >= since:  # added here if its first part could be read here
                label, step = self.left[label], made
            else:  # as after the second part, when the merge was applied
                state, step = self.right[state], since - 1

    def arc(self, state: int, label: int) -> bool:
        """Can token ``label`` follow token ``state``?"""
        found = self.table.get((state, label))
        if found is None:
            if len(self.table) > 2_000_000:
                self.table.clear()
            found = self.table[state, label] = self._arc(state, label, self.last)
        return found

    def encode(self, word: str) -> list[int]:
        """Tokens of a word spelled in one-character symbols of the vocabulary.

        Tries the longest token first, then the shorter ones that it starts
        with. A prefix has a single path, so one that leads no further is
        given up for good.
        """
        arcs, lengths, shorter, n = self.table.get, self.lengths, self.shorter, len(word)
        out: list[int] = []
        start, dead, token = 0, set(), self._longest(word)
        while True:
            while token is not None:
                end = start + lengths[token]
                if end not in dead:
                    if not out:
                        break
                    found = arcs((out[-1], token))
                    if found or (found is None and self.arc(out[-1], token)):
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                if end == n:
                    return out
                start, token = end, self._longest(word[end:])
            elif out:
                dead.add(start)
                token = out.pop()
                start -= lengths[token]
                token = shorter[token]
            else:
                raise ValueError(f"{word!r} has symbols outside the vocabulary")


class WordTokenizer:
    """Encodes and decodes texts with a tokenizer file of this form: NFC, lower
    case, a split pattern, and byte-level pairs with a word-end suffix.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not split["invert"]:
            raise ValueError("the file describes another kind of tokenizer")
        # A last symbol is one with the suffix; here it is one other character.
        suffix = model["end_of_word_suffix"]

        def short(token: str) -> str:
            body = token.removesuffix(suffix)
            return token if body == token else body[:-1] + LAST[body[-1]]

        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.automaton = TokenAutomaton(
            {short(t): i for t, i in model["vocab"].items()}, ((short(u), short(v)) for u, v in merges)
        )
        # Which characters are letters depends on the edition of Unicode, so the
        # library that defines the file's meaning normalizes and splits.
        library = Tokenizer.from_str(definition)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.memory = PieceMemory(self._piece)

    def _word(self, symbols: str) -> list[int]:
        return self.automaton.encode(symbols[:-1] + LAST[symbols[-1]])

    def _piece(self, text: str) -> bytes:
        if max(text) < "\u0130":  # letters that have one form each and are never split
            if text.isalpha():
                return as_bytes(self._word("".join(map(BYTES.__getitem__, text.lower().encode("utf-8")))))
            word = text.rstrip(".,;:!?|$%&*#")
            if word != text and word.isalpha():
                return self.memory[word] + self.memory[text[len(word) :]]
        out: list[int] = []
        for part in self.parts(text):
            if part in self.special:
                out.append(self.special[part])
                continue
            for symbols, _ in self.split(self.normalize(part)):
                out += self._word(symbols)
        return as_bytes(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; white space only separates words."""
        return np.frombuffer(self.memory.join(WHITE_SPACE(text)), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the path, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def encode_column(text: Column | str, definition: str) -> Column:
    """Token ids (array<int>) of a text column; NULL and '' give an empty array.

    ``definition`` is the content of a tokenizer's JSON file. Strings of its
    special tokens in a text become those tokens.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        run = _tokenizer(definition).encode
        found = [run(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, NONE])))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_column(ids: Column | str, definition: str) -> Column:
    """Text of an array of token ids, special tokens included; NULL gives ''."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        run = _tokenizer(definition).decode
        return pa.array([run(x.values.to_numpy().tolist()) if x.is_valid else "" for x in lists], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
