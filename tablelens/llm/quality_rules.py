"""Quality filtering by a decision list learned from labelled documents.

Text statistics, the counts that the rules are learned from and the rules
themselves are all built-in Spark expressions. The learned model is an
ordered list of threshold conjunctions ("symbol_share >= 0.2 and ..."), each
rejecting the documents it matches, which can be read, edited and stored.

Learning is sequential covering: a rule is grown on two thirds of the
labelled documents, one threshold at a time, until it covers no good ones;
its last thresholds are pruned as long as that improves it on the other
third; the documents it covers are taken out, and the next rule is grown.
The learner sees a grid of counts, not documents: Spark bins each statistic
at its quantiles and counts the labels in each cell, so what reaches it is
bounded by ``BINS ** len(STATISTICS)`` cells at any number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.sources.store import work_root

_SPACE = r"[\x20\x09-\x0D]+"
#: What the rules may test, each as an expression over the columns of text_statistics.
STATISTICS = {
    "mean_word_chars": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
}
BINS = 9  # around four quantiles of either label


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where functions over
    array elements use it."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a window of ``width`` words found more than once."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))),
    )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda s: _let(repeated(s), length))

    def repeated(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _let(
        windows,
        lambda h: F.when(F.size(h) == F.size(F.array_distinct(h)), F.lit(0).cast("long")).otherwise(covered(h)),
    )


def text_statistics(docs: DataFrame, text_col: str = "text") -> Column:
    """Struct of whole-text counts, all longs and never NULL (NULL text: as '').

    n_words: runs of characters other than space and TAB to CR; word_chars:
    their code points; n_symbols: characters of ``#*$%&|<>``; n_capitals: A
    to Z; n_lines: lines (split at LF) with a word; n_dup_lines: those equal
    to an earlier line; n_repeat_words: words in three-word windows found
    twice or more in the text, the first occurrence included.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda x: x.cast("long")
    return _let(
        words,
        lambda w: F.struct(
            count(F.size(w)).alias("n_words"),
            count(F.length(F.array_join(w, ""))).alias("word_chars"),
            count(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
            count(F.regexp_count(text, F.lit("[A-Z]"))).alias("n_capitals"),
            count(F.size(lines)).alias("n_lines"),
            count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _words_in_repeated_windows(w).alias("n_repeat_words"),
        ),
    )


def base_failed(stats: Column, *, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Fixed rules applied before the learned ones: too short or mostly repetition."""
    return (stats["n_words"] < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
    )


@dataclass(frozen=True)
class Condition:
    """``statistic >= threshold``, or ``<`` if not ``above``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; the first whose conditions all hold rejects a document."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """The list as one CASE expression over the names in STATISTICS: is the document kept?"""
        cases = "".join(f" WHEN {' AND '.join(map(str, rule))} THEN false" for rule in self.rules)
        return f"CASE{cases} ELSE true END" if cases else "true"

    def keeps(self, stats: Column) -> Column:
        """The verdict over a struct of text statistics; unknown ratios match no rule."""
        values = F.struct(*(ratio(stats, name).alias(name) for name in STATISTICS))
        kept = F.lit(True)
        for rule in reversed(self.rules):
            holds = F.lit(True)
            for c in rule:
                value = values[c.statistic]
                holds = holds & ((value >= c.threshold) if c.above else (value < c.threshold))
            kept = F.when(holds, F.lit(False)).otherwise(kept)
        return kept


def ratio(stats: Column, name: str) -> Column:
    """The statistic ``name`` as a double; NULL where its divisor is 0."""
    top, bottom = STATISTICS[name].split(" / ")
    return F.try_divide(stats[top].cast("double"), stats[bottom].cast("double"))


def learn_decision_list(
    labelled: DataFrame,
    stats_col: str = "stats",
    label_col: str = "quality",
    id_col: str = "doc_id",
    *,
    min_precision: float = 0.95,
    max_rules: int = 12,
) -> DecisionList:
    """Rules that tell documents labelled 0 from those labelled 1.

    ``labelled`` has a struct of text statistics and a label; rows with
    another or no label are ignored. A rule is kept only if at least
    ``min_precision`` of what it rejects, by either part of the labelled
    documents, is labelled 0. Without both labels the list is empty and
    keeps everything.
    """
    names = list(STATISTICS)
    values = labelled.where(F.col(label_col).isin(0, 1)).select(
        *(F.coalesce(ratio(F.col(stats_col), n), F.lit(0.0)).alias(n) for n in names),
        (F.col(label_col) == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("held"),
    )
    # Thresholds from both labels, so that a rare kind of bad text has bins of its own.
    shares = [0.1, 0.5, 0.8, 0.95]
    rows = values.groupBy("bad").agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in names)).collect()
    cuts = {n: sorted({v for r in rows for v in r[n]}) for n in names}
    bins = [
        sum((F.when(F.col(n) >= t, 1).otherwise(0) for t in cuts[n]), F.lit(0)).alias(n) for n in names
    ]
    grid = values.select(*bins, "bad", "held").groupBy(*names, "held").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")
    )
    cells = [(tuple(r[n] for n in names), r["held"], r["bad"], r["good"]) for r in grid.collect()]
    rules = []
    while len(rules) < max_rules:
        rule = _prune(_grow([c for c in cells if not c[1]], cuts, names), [c for c in cells if c[1]])
        bad, good = _covered(rule, cells)
        if not rule or bad < min_precision * (bad + good) or not bad:
            break
        rules.append(
            tuple(Condition(names[f], above, float(cuts[names[f]][cut])) for f, above, cut in rule)
        )
        cells = [c for c in cells if not _matches(rule, c[0])]
    return DecisionList(tuple(rules))


def _matches(rule: list, cell: tuple) -> bool:
    return all((cell[f] > cut) == above for f, above, cut in rule)


def _covered(rule: list, cells: list) -> tuple[int, int]:
    hit = [c for c in cells if _matches(rule, c[0])]
    return sum(c[2] for c in hit), sum(c[3] for c in hit)


def _grow(cells: list, cuts: dict, names: list) -> list:
    """Adds the threshold with the best information gain until no good document is covered."""
    rule: list = []
    bad, good = _covered(rule, cells)
    while bad and good:
        best = None
        for f, name in enumerate(names):
            for cut in range(len(cuts[name])):
                for above in (True, False):
                    p, n = _covered([*rule, (f, above, cut)], cells)
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = (gain, (f, above, cut), p, n)
        if best is None:
            break
        _, condition, bad, good = best
        rule.append(condition)
        cells = [c for c in cells if _matches([condition], c[0])]
    return rule


def _prune(rule: list, cells: list) -> list:
    """The beginning of the rule that does best on documents it was not grown on."""

    def worth(part: list) -> float:
        bad, good = _covered(part, cells)
        return (bad - good) / (bad + good) if bad + good else -1

    parts = [rule[:n] for n in range(len(rule), 0, -1)]
    return max(parts, key=worth, default=[])


def assess(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """(``id_col``, stats, base_failed, kept) of every row of ``docs``.

    The decision list is learned from the rows of ``docs`` with a label in
    ``labels`` (same ``id_col``) that pass the fixed rules. ``kept`` is
    false where base_failed, else the list's verdict, and never NULL. An
    empty table gives no rows; without labels only the fixed rules reject.
    Rows with a NULL id are judged but not learned from.
    """
    work_root(docs.sparkSession)
    read = (
        docs.select(F.col(id_col), text_statistics(docs, text_col).alias("stats"))
        .withColumn("base_failed", base_failed(F.col("stats")))
        .checkpoint()
    )
    return read.withColumn("kept", _verdict(read, labels, id_col, "stats", label_col))


def _verdict(read: DataFrame, labels: DataFrame, id_col: str, stats: str, label_col: str) -> Column:
    """Whether a row of ``read`` is kept, by the fixed rules and those learned from its labelled rows."""
    fine = ~base_failed(F.col(stats))
    labelled = read.where(fine).select(id_col, stats).join(labels.select(F.col(id_col), F.col(label_col).alias("label")), id_col)
    return fine & learn_decision_list(labelled, stats, "label", id_col).keeps(F.col(stats))


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """The rows of ``docs`` that :func:`assess` keeps, with their columns.

    Each row is judged by its own text, whatever its id: of rows with one id
    the good ones stay, and so do good rows with a NULL id.
    """
    work_root(docs.sparkSession)
    stats = "_".join(["stats", *docs.columns])  # a name that no column has
    stored = docs.withColumn(stats, text_statistics(docs, text_col)).checkpoint()
    return stored.where(_verdict(stored, labels, id_col, stats, label_col)).select(docs.columns)
