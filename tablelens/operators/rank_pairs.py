"""Order statistics of many column pairs at once, exact and without joins.

Each column is cut at quantiles. A *place* says where a value lies: odd
places hold one cut value each, even ones what lies strictly between two
cuts. So a frequent value has a place of its own, in which nothing is left
to be ordered, and the other places hold few rows. What the places alone
tell about a pair of columns comes from a grid of counts; the rest is
ordered within one place at a time.

With n rows a column has about sqrt(n) / 4 places, so both the grid of a
pair and the rows of an even place stay far below n.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Pairs = list[tuple[int, int]]


def cut_points(values: DataFrame) -> list[np.ndarray]:
    """Different quantiles of each column of doubles."""
    parts = max(2, round(math.sqrt(values.count()) / 8))
    shares = [i / parts for i in range(parts + 1)]
    found = values.agg(*(F.percentile_approx(c, shares, 10 * parts).alias(c) for c in values.columns)).first()
    return [np.unique(np.array(x or [], float)) for x in found]


def _by_pair(values: DataFrame, pairs: Pairs, cuts: list[np.ndarray], make: Callable, schema: str) -> DataFrame:
    """Rows of the arrays that ``make`` returns for each pair, from its number
    and the values and places of both columns in rows that have both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            places = [
                (np.searchsorted(c, v) + np.searchsorted(c, v, side="right")).astype(np.int32) for c, v in zip(cuts, columns)
            ]
            for number, (i, j) in enumerate(pairs):
                both = ~(np.isnan(columns[i]) | np.isnan(columns[j]))
                made = make(number, columns[i][both], columns[j][both], places[i][both], places[j][both])
                pair = np.full(len(next(iter(made.values()))), number, np.int32)
                yield pa.RecordBatch.from_pydict({"pair": pair, **made})

    return values.mapInArrow(run, f"pair int, {schema}")


def _grid(values: DataFrame, pairs: Pairs, cuts: list[np.ndarray]) -> DataFrame:
    """(pair, px, py, n): rows in each combination of places."""
    places = _by_pair(values, pairs, cuts, lambda _, x, y, px, py: {"px": px, "py": py}, "px int, py int")
    return places.groupBy("pair", "px", "py").agg(F.count(F.lit(1)).alias("n"))


def _two(n: np.ndarray) -> int:
    """Ways to choose two of ``n``, summed."""
    return int((n * (n - 1) // 2).sum())


def discordant(x: np.ndarray, y: np.ndarray) -> int:
    """Number of row pairs in which the row with the larger x has the smaller y.

    In the order of x, each such pair has the larger y first. The ranks of y
    first differ at one bit, so the ones before each zero are counted bit by
    bit among ranks with equal higher bits.
    """
    rank = np.unique(y, return_inverse=True)[1][np.lexsort((y, x))]
    rank = rank.astype(np.uint16 if len(rank) <= 1 << 16 else np.int64)
    total = 0
    for bit in reversed(range(int(rank.max()).bit_length())):
        one = (rank >> bit & 1).astype(np.int64)
        before = np.cumsum(one) - one
        higher = rank >> bit >> 1
        first = np.concatenate([[True], higher[1:] != higher[:-1]])
        total += int(((before - np.maximum.accumulate(np.where(first, before, 0))) * (1 - one)).sum())
        rank = rank[np.argsort(rank >> bit, kind="stable")]
    return total


_ORDERS = "pair int, n long, discordant long, tied_x long, tied_y long, tied_both long"


def _orders(*figures: int) -> pa.Table:
    names = [f.split()[0] for f in _ORDERS.split(", ")]
    return pa.table({n: pa.array([v], pa.int32() if n == "pair" else pa.int64()) for n, v in zip(names, figures)})


def _orders_of_grid(table: pa.Table) -> pa.Table:
    pair, px, py, n = (table.column(c).to_numpy() for c in ("pair", "px", "py", "n"))
    grid = np.zeros((px.max() + 1, py.max() + 1), np.int64)
    grid[px, py] = n
    # Rows of smaller x and larger y than each place.
    across = np.zeros_like(grid)
    across[1:, :-1] = np.cumsum(np.cumsum(grid[:, ::-1], axis=1)[:, ::-1], axis=0)[:-1, 1:]
    crossed = int((grid * across).sum())
    return _orders(
        pair[0], n.sum(), crossed, _two(grid.sum(axis=1)[1::2]), _two(grid.sum(axis=0)[1::2]), _two(grid[1::2, 1::2])
    )


def _orders_in_place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    pair, side, _ = (k.as_py() for k in key)
    x, y = table.column("x").to_numpy(), table.column("y").to_numpy()
    equal = lambda *v: np.unique(np.column_stack(v), axis=0, return_counts=True)[1] if len(v) > 1 else np.unique(*v, return_counts=True)[1]
    if side == 0:
        return _orders(pair, 0, discordant(x, y), _two(equal(x)), 0, _two(equal(x, y)))
    # x is a place here; rows that share an even one were compared there.
    single = x % 2 == 1
    return _orders(pair, 0, discordant(x, y), 0, _two(equal(y)), _two(equal(x[single], y[single])))


def pair_orders(values: DataFrame, pairs: Pairs) -> DataFrame:
    """(pair, n, discordant, tied_x, tied_y, tied_both) for each of ``pairs``.

    ``pairs`` hold column numbers of ``values`` (doubles, no NaN). n counts
    the rows with both values, the others pairs of such rows. A pair of
    columns without such rows is left out.
    """
    cuts = cut_points(values)

    def make(_, x, y, px, py) -> dict[str, np.ndarray]:
        a, b = px % 2 == 0, py % 2 == 0
        return {
            "side": np.repeat(np.array([0, 1], np.int32), [a.sum(), b.sum()]),
            "place": np.concatenate([px[a], py[b]]),
            "x": np.concatenate([x[a], px[b].astype(float)]),
            "y": np.concatenate([y[a], y[b]]),
        }

    rows = _by_pair(values, pairs, cuts, make, "side int, place int, x double, y double")
    inside = rows.groupBy("pair", "side", "place").applyInArrow(_orders_in_place, _ORDERS)
    between = _grid(values, pairs, cuts).groupBy("pair").applyInArrow(_orders_of_grid, _ORDERS)
    figures = [f.split()[0] for f in _ORDERS.split(", ")][1:]
    return between.union(inside).groupBy("pair").agg(*(F.sum(c).alias(c) for c in figures))


def _middle_ranks(values: np.ndarray) -> np.ndarray:
    """1-based ranks; equal values share the mean of theirs."""
    _, which, n = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(n) - (n - 1) / 2)[which]


def rank_products(values: DataFrame, pairs: Pairs) -> DataFrame:
    """(pair, sxx, syy, sxy): sums of products of the ranks' distances from their mean.

    Ranks are taken for each of ``pairs`` among the rows with both values;
    arguments are as in :func:`pair_orders`.
    """
    cuts = cut_points(values)
    grid = _grid(values, pairs, cuts)
    sides = F.inline(F.array(*(F.struct(F.lit(i).alias("side"), F.col(c).alias("place"), "n") for i, c in enumerate(("px", "py")))))
    # A few figures per place reach the driver.
    counted = grid.select("pair", sides).groupBy("pair", "side", "place").agg(F.sum("n").alias("n")).collect()
    sizes = [[np.zeros(2 * len(cuts[c]) + 1, np.int64) for c in pair] for pair in pairs]
    for row in counted:
        sizes[row.pair][row.side][row.place] = row.n
    most = max((int(s[::2].max()) for pair in sizes for s in pair), default=0) + 1

    def part(size: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rows of one frequent value may be dealt to several tasks."""
        parts = np.where(place % 2 == 1, size[place] // most + 1, 1)
        return (np.arange(len(place)) % parts).astype(np.int32)

    def ranks(pair: int, side: int, place: int, found: np.ndarray) -> np.ndarray:
        size = sizes[pair][side]
        inside = (size[place] + 1) / 2 if place % 2 else _middle_ranks(found)
        return np.zeros(len(found)) + (size[:place].sum() - (size.sum() + 1) / 2 + inside)

    def make(pair, x, y, px, py) -> dict[str, np.ndarray]:
        return {"place": px, "part": part(sizes[pair][0], px), "x": x, "y": y, "py": py}

    def rank_x(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pair, place, _ = (k.as_py() for k in key)
        py = table.column("py").to_numpy()
        return pa.table({
            "pair": table.column("pair"), "place": py, "part": part(sizes[pair][1], py),
            "x": ranks(pair, 0, place, table.column("x").to_numpy()), "y": table.column("y"),
        })

    def multiply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pair, place, _ = (k.as_py() for k in key)
        x, y = table.column("x").to_numpy(), ranks(pair, 1, place, table.column("y").to_numpy())
        return pa.table({"pair": pa.array([pair], pa.int32()), "sxx": [x @ x], "syy": [y @ y], "sxy": [x @ y]})

    key = ["pair", "place", "part"]
    rows = _by_pair(values, pairs, cuts, make, "place int, part int, x double, y double, py int")
    ranked = rows.groupBy(*key).applyInArrow(rank_x, "pair int, place int, part int, x double, y double")
    products = ranked.groupBy(*key).applyInArrow(multiply, "pair int, sxx double, syy double, sxy double")
    return products.groupBy("pair").agg(*(F.sum(c).alias(c) for c in ("sxx", "syy", "sxy")))
