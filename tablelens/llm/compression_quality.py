"""Quality scores from how well a text compresses with good and bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text like the good ones becomes smaller with the
first. The difference of the two compressed sizes, divided by the size of
the text, is turned into the probability of the label "good" by a logistic
curve fitted on labelled texts that the dictionaries have not seen.

Only the fit reads a sample, at most ``sample`` texts of either label; every
row is scored, over its whole text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are compressed in pieces, so that a dictionary counts as much at their end.
PIECE = 1024
_DICTIONARY = 112_640


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY, [p for t in texts for p in _pieces(t) if len(p) >= 64]).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-_DICTIONARY:]


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text, and the curve that calibrates their difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    level: float = 0.0

    def __reduce__(self):
        return CompressionModel, (self.good, self.bad, self.slope, self.level)

    @cached_property
    def _packers(self) -> list[zstandard.ZstdCompressor]:
        packers = []
        for data in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=3)
            packers.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        return packers

    def difference(self, text: str | None) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        data = (text or "").encode("utf-8")
        good, bad = (sum(len(p.compress(x)) for x in _pieces(data)) for p in self._packers)
        return (bad - good) / max(len(data), 1)

    def score(self, text: str | None) -> float:
        """Probability of the label 1."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * self.difference(text) + self.level))))

    def score_column(self, text: Column) -> Column:
        """The score of every text of a column; NULL counts as empty."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t.as_py()) for t in texts], pa.float64())

        return score(text)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of the likeliest logistic curve, by Newton's method."""
    scale = float(np.abs(x).max()) or 1.0
    data, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    # A slight pull to 0 keeps the curve finite where a sample is separated perfectly.
    pull = np.array([1e-2, 1e-4])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -500, 500)))
        step = np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + np.diag(pull), data.T @ (p - y) + pull * w)
        w = w - step * min(1.0, 5 / max(float(np.abs(step).max()), 1e-12))
    return float(w[0] / scale), float(w[1])


def fit(texts: list[tuple[str, int]]) -> CompressionModel:
    """A model from (text, label) pairs: two of three build the dictionaries, the third calibrates.

    With one label only, the score is 0.5 for every text.
    """
    parts = {q: [t.encode("utf-8") for t, label in texts if label == q] for q in (0, 1)}
    if not all(parts.values()):
        return CompressionModel(b"good", b"bad")
    for_dictionary = {q: [t for i, t in enumerate(p) if i % 3 or len(p) < 3] for q, p in parts.items()}
    model = CompressionModel(_dictionary(for_dictionary[1]), _dictionary(for_dictionary[0]))
    seen = [(model.difference(t.decode("utf-8")), q) for q, p in parts.items() for t in p[::3]]
    x, y = np.array(seen).T
    return CompressionModel(model.good, model.bad, *_logistic(x, y))


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    sample: int = 3000,
    longest: int = 100_000,
) -> CompressionModel:
    """Fit on at most ``sample`` labelled texts of either label, of up to ``longest`` characters.

    ``labels`` has ``id_col`` and a label 0 or 1; other rows are ignored.
    The sample is chosen by a hash of the id, so it stays the same.
    """
    chosen = None
    for label in (0, 1):
        part = labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull())
        part = part.select(F.col(id_col).alias("_id"), F.lit(label).alias("_label"))
        part = part.orderBy(F.xxhash64("_id"), "_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * sample rows of an id and a label.
    texts = docs.where(F.length(text_col) <= longest).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    rows = texts.select(F.col("_id"), F.col(text_col), "_label").collect()
    return fit([(r[1], r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1]))])


def score_quality(
    docs: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text", *, least: float = 0.7
) -> DataFrame:
    """(``id_col``, score, predicted) of every row; predicted is 1 from a score of ``least`` on."""
    scored = docs.select(F.col(id_col), model.score_column(F.col(text_col).cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
