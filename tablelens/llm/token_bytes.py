"""Fast tokenizing of whole texts: tokens of repeated pieces are remembered.

Tokenizers split a text into pieces before they look for tokens, and never
join across white space. So a text is the concatenation of its pieces, and
a piece seen before need not be tokenized again. Token ids are held as
little-endian unsigned 32-bit integers, the form in which they are stored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

_PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s+").findall
#: White space to Python but not to the tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]").search
_LONG = 64


def _byte_characters() -> tuple[str, ...]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself for visible Latin-1 characters, the following code points from 256 for the rest."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return tuple(chr(b if b in shown else next(rest)) for b in range(256))


BYTES = _byte_characters()


def as_bytes(ids: Iterable[int]) -> bytes:
    """Token ids in the form in which they are held."""
    return np.array(ids, "<u4").tobytes()


class PieceMemory(dict):
    """Piece -> bytes of its token ids, computed by ``encode`` when first asked for."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 1_000_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        found = self.encode(piece)
        if len(piece) <= _LONG:
            if len(self) >= self.most:
                self.clear()
            self[piece] = found
        return found

    def join(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


class TextEncoder:
    """Token ids of whole texts by the tokenizers library, without added tokens.

    ``definition`` is the content of a tokenizer's JSON file; truncation and
    padding that it may ask for are not applied.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = PieceMemory(self._piece)
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # The form in which the model gets a word of letters, for the two kinds of file known here.
        self.word = None
        if spec["pre_tokenizer"]["type"] == "ByteLevel" and not spec["normalizer"]:
            self.word = lambda word: word
        elif spec["model"]["end_of_word_suffix"] and spec["normalizer"]["normalizers"][-1]["type"] == "Lowercase":
            self.word = lambda word: word.removeprefix(" ").lower()

    def _piece(self, text: str) -> bytes:
        """Tokens of a piece; plain words go to the model without the steps before it."""
        if self.word and max(text) < "\u0130":  # letters that have one form each
            if text.removeprefix(" ").isalpha():
                symbols = "".join(map(BYTES.__getitem__, self.word(text).encode("utf-8")))
                return as_bytes([t.id for t in self.tokenizer.model.tokenize(symbols)])
            word = text.rstrip(".,;:!?|$%&*#")
            if word != text and word.removeprefix(" ").isalpha():
                return self.memory[word] + self.memory[text[len(word) :]]
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if _SEPARATORS(text) or any(s in text for s in self.special):
            return self._whole(text)
        return self.memory.join(_PIECES(text))


@cache
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per process, so that its memory lasts."""
    return TextEncoder(definition)
