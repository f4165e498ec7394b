"""Texts rearranged for training a model to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, which are
written in another order with a marker before each. Texts are handled as the
UTF-8 bytes in which they are stored. Places counted in characters and in
bytes are converted by an index of the exceptions only: where each character
of several bytes stands, and how many bytes it has beyond one. Between two
exceptions, and so in plain English altogether, both counts run in step.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class Markers:
    """What stands before each part. Texts that contain a marker are left plain."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        found = tuple(m.encode() for m in (self.prefix, self.suffix, self.middle))
        overlap = any(a.endswith(b[:n]) for a in found for b in found for n in range(1, len(b)))
        if not all(found) or overlap or len({*found}) < 3:
            raise ValueError("markers must differ, and none may begin as another one ends")
        return found


class CharacterIndex:
    """Converts places in a text between characters and bytes."""

    def __init__(self, data: np.ndarray):
        """``data`` are the bytes of a UTF-8 text."""
        first = np.flatnonzero(data >= 0xC0)
        lead = data[first]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])  # of all exceptions before each
        self.byte = first
        self.character = first - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_byte(self, character: int) -> int:
        return character + int(self.excess[np.searchsorted(self.character, character)])

    def to_character(self, byte: int) -> int:
        """``byte`` is the place of a character's first byte, or the end."""
        return byte - int(self.excess[np.searchsorted(self.byte, byte)])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Places (in bytes) where a run of letters A-Z or any other character begins."""
    letter = _LETTER[data]
    begins = ~letter & ((data & 0xC0) != 0x80)
    begins[:1] |= letter[:1]
    begins[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(begins)


def rearrange(
    text: bytes, draws: tuple[int, int, int, int], markers: tuple[bytes, bytes, bytes], unit: str, plain: int, spm: int
) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of the prefix, of the middle, output) of one text."""
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    starts = _word_starts(data) if unit == "words" else None
    n = index.length if starts is None else len(starts)
    if not n or any(m in text for m in markers) or draws[2] % 100 >= 100 - plain:
        return n, "plain", None, None, text
    cuts = sorted(d % (n + 1) for d in draws[:2])
    if starts is None:
        characters, places = cuts, [index.to_byte(c) for c in cuts]
    else:
        places = [int(starts[c]) if c < n else len(text) for c in cuts]
        characters = [index.to_character(b) for b in places]
    head, middle, tail = text[: places[0]], text[places[0] : places[1]], text[places[1] :]
    p, s, m = markers
    form = "spm" if draws[3] % 100 < spm else "psm"
    parts = (s, tail, p, head, m, middle) if form == "spm" else (p, head, s, tail, m, middle)
    return n, form, characters[0], characters[1] - characters[0], b"".join(parts)


def fill_in_middle(
    text: Column,
    key: Column,
    *,
    seed: int = 1,
    unit: str = "words",
    plain: int = 10,
    spm: int = 20,
    markers: Markers = Markers(),
) -> Column:
    """The training form of ``text``: struct(n, form, prefix_chars, middle_chars, output).

    Cuts fall between ``unit``: "words" (runs of letters A-Z; any other
    character is one of its own) or "characters"; ``n`` is their number.
    ``plain`` percent of the texts stay as they are; of the others ``spm``
    percent have the suffix first (form "spm"), the rest the prefix ("psm").
    A part may be empty. Empty texts, NULL (read as empty) and texts that
    contain a marker are always plain, with NULL for both lengths.

    All choices follow from ``seed`` and ``key``, so a rerun makes the same
    texts and rows with equal keys are cut by the same numbers; a NULL key
    counts as ''.
    """
    if unit not in ("words", "characters"):
        raise ValueError("unit must be 'words' or 'characters'")
    strings = markers.encoded()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def arranged(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        rows = zip(texts, *(x.to_pylist() for x in numbers))
        found = [rearrange(t.as_py() or b"", tuple(h), strings, unit, plain, spm) for t, *h in rows]
        kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
        columns = [pa.array(x, k) for x, k in zip(zip(*found) if found else [()] * 5, kinds.values())]
        columns[-1] = columns[-1].cast(pa.string())
        return pa.StructArray.from_arrays(columns, list(kinds))

    return arranged(text.cast("binary"), *draws)


def original_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``, exactly."""
    markers.encoded()
    p, s, m = (re.escape(x) for x in (markers.prefix, markers.suffix, markers.middle))
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)", "$2$3$1"))
        .otherwise(output)
    )
