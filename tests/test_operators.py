"""Edge cases of the column functions and operators on small frames."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.functions.dates import release_date, release_year
from tablelens.functions.grades import gpa_band, gpa_band_legacy, grade_points
from tablelens.functions.numeric import percent, round_half_up
from tablelens.functions.text import parse_long, parse_number, text_prefix
from tablelens.operators import encoding
from tablelens.operators.cleaning import (
    drop_duplicate_rows,
    duplicate_rows,
    fill_from_siblings,
    keep_first,
    recode,
    sibling_candidates,
    value_counts,
)
from tablelens.operators.cohorts import completion_rate, flag_membership, split_cohorts, weighted_mean
from tablelens.operators.correlation import kendall, pearson, spearman, to_matrix
from tablelens.operators.encoding import encode_first_seen, encode_sorted
from tablelens.operators.panel import running_total
from tablelens.operators.profiling import approx_quartiles, box_stats, histogram, linear_fit, null_profile
from tablelens.plans.housing import with_owner_split, with_property_split


def col_values(df, name):
    return [r[name] for r in df.collect()]


def test_percent_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 4.0), (float("nan"), 1.0)], "a double, b double")
    assert col_values(df.select(percent("a", "b").alias("p")), "p") == [25.0, None, None, None]


def test_parse_long_and_number(spark):
    df = spark.createDataFrame([("9",), ("10",), ("",), ("412.0",), (" 12 ",), ("-3",), ("x1",), (None,), ("99999999999999999999",)], "t string")
    out = df.select(parse_long("t").alias("l"), parse_number("t").alias("d")).collect()
    assert [r.l for r in out] == [9, 10, None, None, 12, -3, None, None, None]
    assert [r.d for r in out][:6] == [9.0, 10.0, None, 412.0, 12.0, -3.0]
    peak = df.agg(F.max(parse_long("t")).alias("m")).first().m
    assert peak == 12


def test_running_total_equal_dates_share_a_total(spark):
    rows = [("x", 1, None), ("x", 2, 5), ("x", 2, 6), ("x", 3, None), ("y", 1, 7)]
    df = spark.createDataFrame(rows, "k string, d int, v long")
    daily = df.groupBy("k", "d").agg(F.sum("v").alias("v"))
    out = running_total(daily, ["k"], "d", "v", "total").orderBy("k", "d")
    assert [(r.k, r.d, r.total) for r in out.collect()] == [
        ("x", 1, None), ("x", 2, 11), ("x", 3, 11), ("y", 1, 7)
    ]


def test_fill_from_siblings_lowest_id_donor(spark):
    rows = [(1, "p", None), (2, "p", "z"), (3, "P ", "a"), (4, "q", None), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, k string, v string")
    out = {r.id: r.v for r in fill_from_siblings(df, "k", "v", "id").collect()}
    assert out == {1: "z", 2: "z", 3: "a", 4: None, 5: None}


def test_sibling_candidates_pairs(spark):
    rows = [(1, "p", None), (2, "p", "z"), (2, "p", "z"), (3, "q", None)]
    df = spark.createDataFrame(rows, "UniqueID long, ParcelID string, PropertyAddress string")
    out = sibling_candidates(df, "ParcelID", "PropertyAddress", "UniqueID").collect()
    assert sorted((r.a_UniqueID, r.b_UniqueID, r.fill_value) for r in out) == [(1, 2, "z"), (1, 2, "z")]


def test_split_property_address(spark):
    df = spark.createDataFrame([("1 A ST, X",), ("1 A ST, X, Y",), ("NO COMMA",), (None,)], "PropertyAddress string")
    out = with_property_split(df).collect()
    assert [(r.PropertySplitAddress, r.PropertySplitCity) for r in out] == [
        ("1 A ST", " X"), ("1 A ST", " X, Y"), (None, None), (None, None)
    ]


def test_split_owner_address_both_ways(spark):
    df = spark.createDataFrame(
        [("1 A ST, X, Y",), ("X, Y",), ("1 St. Ann, X, Y",), ("UNIT 5, 12 X ST. N, C, S",), (None,)],
        "OwnerAddress string",
    )
    plain = [(r.OwnerSplitAddress, r.OwnerSplitCity, r.OwnerSplitState) for r in with_owner_split(df).collect()]
    assert plain[:3] == [("1 A ST", " X", " Y"), (None, "X", " Y"), ("1 St. Ann", " X", " Y")]
    assert plain[4] == (None, None, None)
    legacy = [(r.OwnerSplitAddress, r.OwnerSplitCity, r.OwnerSplitState) for r in with_owner_split(df, legacy=True).collect()]
    assert legacy[0] == ("1 A ST", " X", " Y")
    assert legacy[2][0] == " Ann"
    assert legacy[3] == (None, None, None)


def test_value_counts_and_recode(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,), ("y ",), ("n",), ("Yes",), ("maybe",)], "v string")
    counts = {r.v: r.n for r in value_counts(df, "v").collect()}
    assert counts == {None: 0, "Y": 3, "n": 1, "Yes": 1, "maybe": 1}
    recoded = col_values(df.select(recode("v", {"Y": "Yes", "N": "No"}).alias("r")), "r")
    assert recoded == ["Yes", "Yes", None, "Yes", "No", "Yes", "maybe"]
    again = df.select(recode("v", {"Y": "Yes", "N": "No"}).alias("v")).select(recode("v", {"Y": "Yes", "N": "No"}).alias("r"))
    assert col_values(again, "r") == recoded


def test_duplicate_rows_numbering(spark):
    rows = [(7, "a", None), (3, "a", None), (9, "A ", None), (9, "A ", None), (4, "b", None)]
    df = spark.createDataFrame(rows, "id long, k string, z string")
    out = duplicate_rows(df, ["k", "z"], "id", fold_cols={"k"}).collect()
    assert sorted((r.id, r.row_num) for r in out) == [(7, 2), (9, 3), (9, 4)]
    # Kept rows plus duplicates equal the input.
    groups = keep_first(df, [F.lower(F.rtrim("k")), F.col("z")], "id").count()
    assert groups + len(out) == df.count()


def test_duplicate_rows_distributed_path(spark):
    spark.conf.set("tablelens.ranking.maxLocalRows", "0")
    try:
        rows = [(i, "hot" if i % 3 else f"k{i}") for i in range(1, 400)]
        df = spark.createDataFrame(rows, "id long, k string")
        out = duplicate_rows(df, ["k"], "id").collect()
    finally:
        spark.conf.unset("tablelens.ranking.maxLocalRows")
    hot = sorted(r.row_num for r in out if r.k == "hot")
    assert hot == list(range(2, 267))


def test_drop_duplicate_rows_keeps_lowest_id(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", 1.0), (4, "A", None)]
    df = spark.createDataFrame(rows, "row_id long, name string, x double")
    out = sorted(r.row_id for r in drop_duplicate_rows(df, ignore=["row_id"], keep_min="row_id").collect())
    assert out == [1, 3, 4]


def test_null_profile_rounds_half_to_even(spark):
    rows = [(None if i == 0 else 1, None if i < 3 else "x", float("nan") if i == 7 else 1.0, "") for i in range(8)]
    df = spark.createDataFrame(rows, "a int, b string, c double, d string")
    out = [(r.position, r.column_name, r.pct_missing) for r in null_profile(df).collect()]
    assert out == [(1, "a", 12), (2, "b", 38), (3, "c", 12), (4, "d", 0)]


def test_text_prefix_and_release_dates(spark):
    df = spark.createDataFrame(
        [("1986-08-22",), ("June 13, 1980 (United States)",), ("February 30, 1990",), ("1999",), ("june 1, 1990",), (None,)],
        "released string",
    )
    out = df.select(
        text_prefix("released", 4).alias("p"),
        release_date("released").alias("d"),
        release_year("released").alias("y"),
    ).collect()
    assert [r.p for r in out][:2] == ["1986", "June"]
    assert [r.d for r in out] == [dt.date(1986, 8, 22), dt.date(1980, 6, 13), None, None, None, None]
    assert [r.y for r in out] == [1986, 1980, None, 1999, None, None]


def test_encodings(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b"), (5, "c")], "id long, v string")
    s = {r.id: r.v for r in encode_sorted(df, ["v"], "id").collect()}
    f = {r.id: r.v for r in encode_first_seen(df, ["v"], "id").collect()}
    assert [s[i] for i in range(1, 6)] == [1, 0, -1, 1, 2]
    assert [f[i] for i in range(1, 6)] == [0, 1, -1, 0, 2]


def test_encodings_distributed_path(spark):
    spark.conf.set("tablelens.ranking.maxLocalRows", "0")
    try:
        rows = [(i, f"v{(i * 7) % 50:03d}", float(i % 5)) for i in range(300)]
        df = spark.createDataFrame(rows, "id long, t string, x double")
        s = {r.id: (r.t, r.x) for r in encode_sorted(df, ["t"], "id").collect()}
        f = {r.id: (r.t, r.x) for r in encode_first_seen(df, ["t", "x"], "id").collect()}
    finally:
        spark.conf.unset("tablelens.ranking.maxLocalRows")
    assert all(s[i][0] == (i * 7) % 50 for i in range(300))
    assert all(f[i][1] == i % 5 for i in range(300))


XY = [(1.0, 2.0), (2.0, 1.0), (2.0, 3.0), (4.0, 3.0), (10.0, 9.0)]


def _corr(result, a="x", b="y"):
    return {(r.col_a, r.col_b): r.corr for r in result.collect()}[(a, b)]


def test_three_correlations_on_ties(spark):
    df = spark.createDataFrame(XY, "x double, y double")
    assert _corr(pearson(df, ["x", "y"])) == pytest.approx(0.958355, abs=1e-6)
    assert _corr(spearman(df, ["x", "y"])) == pytest.approx(0.763158, abs=1e-6)
    assert _corr(kendall(df, ["x", "y"])) == pytest.approx(0.666667, abs=1e-6)
    assert _corr(kendall(df, ["x", "y"]), "y", "x") == pytest.approx(0.666667, abs=1e-6)
    assert _corr(pearson(df, ["x", "y"]), "x", "x") == 1.0


def test_pearson_pairwise_missing_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 3.0, 5.0), (4.0, 9.0, 5.0), (None, 7.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    out = pearson(df, ["x", "y", "c"])
    assert out.count() == 9
    assert _corr(out) == pytest.approx(0.835766, abs=1e-6)
    assert _corr(out, "x", "c") is None
    assert _corr(out, "c", "c") is None
    wide = to_matrix(out, ["x", "y", "c"]).collect()
    assert len(wide) == 3


def test_linear_fit_and_box_stats(spark):
    df = spark.createDataFrame(XY, "x double, y double")
    fit = linear_fit(df, "y", "x").first()
    assert (fit.n, round(fit.slope, 6), round(fit.intercept, 6), round(fit.r2, 6)) == (5, 0.825758, 0.462121, 0.918445)
    box = box_stats(df, "x").first()
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.n_outliers) == (2.0, 2.0, 4.0, 1.0, 4.0, 1)
    const = spark.createDataFrame([(1.0, 3.0), (1.0, 4.0)], "x double, y double")
    nofit = linear_fit(const, "y", "x").first()
    assert (nofit.n, nofit.slope, nofit.intercept, nofit.r2) == (2, None, None, None)


def test_box_stats_distributed_matches_local(spark):
    rows = [(float((i * 37) % 101),) for i in range(500)] + [(1000.0,), (None,)]
    df = spark.createDataFrame(rows, "x double")
    local = box_stats(df, "x").first()
    spark.conf.set("tablelens.ranking.maxLocalRows", "0")
    try:
        spread = box_stats(df, "x").first()
    finally:
        spark.conf.unset("tablelens.ranking.maxLocalRows")
    assert local == spread
    assert local.n == 501 and local.n_outliers == 1


def test_approx_quartiles_rank_error(spark):
    rows = [(float(i),) for i in range(2000)]
    q = approx_quartiles(spark.createDataFrame(rows, "x double"), "x").first()
    assert q.n == 2000
    for value, p in ((q.q1, 0.25), (q.median, 0.5), (q.q3, 0.75)):
        assert abs(value - p * 2000) <= 0.01 * 2000
    assert q.q1 <= q.median <= q.q3


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (3.75,), (4.0,), (4.5,), (None,)], "g double")
    out = histogram(df, "g", 0.0, 4.0, 16).collect()
    assert len(out) == 16
    counts = {i + 1: r.n for i, r in enumerate(out)}
    assert counts[1] == 1 and counts[2] == 1 and counts[16] == 2 and sum(counts.values()) == 4
    assert (out[15].bin_lo, out[15].bin_hi) == (3.75, 4.0)


def test_cohorts_split(spark):
    accepted = spark.createDataFrame([(i, "M") for i in range(1, 6)] + [(None, "M")], "sid long, major string")
    grades = spark.createDataFrame([(i,) for i in range(1, 5)] + [(None,)], "sid long")
    alumni = spark.createDataFrame([(1,), (1,), (None,)], "sid long")
    unretained = spark.createDataFrame([(2,)], "sid long")
    expelled = spark.createDataFrame([(3,), (99,)], "sid long")
    out = {r.sid: r.status for r in split_cohorts(accepted, "sid", grades, [alumni, unretained, expelled]).collect()}
    assert out == {1: "former", 2: "former", 3: "former", 4: "current"}


def test_completion_rate_and_weighted_mean(spark):
    former = spark.createDataFrame([(1, "X", True), (2, "X", False), (3, "Y", False), (4, None, True)], "sid long, major string, alum boolean")
    rates = {r.major: r.grad_rate for r in completion_rate(former, "major", "alum").collect()}
    assert rates == {"X": 0.5}
    kept = {r.major: r.grad_rate for r in completion_rate(former, "major", "alum", keep_empty=True).collect()}
    assert kept == {"X": 0.5, "Y": 0.0}
    rows = [(1, "A", 3.0), (1, "W", 1.0), (2, "W", 1.0)]
    g = spark.createDataFrame(rows, "sid long, grade string, credits double")
    mean = {r.sid: r.gpa for r in weighted_mean(g, ["sid"], grade_points("grade"), F.col("credits"), "gpa").collect()}
    assert mean == {1: 3.0, 2: None}
    skip = {r.sid: r.gpa for r in weighted_mean(g, ["sid"], grade_points("grade"), F.col("credits"), "gpa", skip_missing=True).collect()}
    assert skip == {1: 4.0, 2: None}


def test_flag_membership_keeps_rows(spark):
    base = spark.createDataFrame([(1,), (1,), (2,), (None,)], "sid long")
    members = spark.createDataFrame([(1,)], "sid long")
    out = flag_membership(base, members, "sid", "m")
    assert sorted((r.sid is None, r.m) for r in out.collect()) == [(False, False), (False, True), (False, True), (True, False)]


def test_grade_points_and_bands(spark):
    df = spark.createDataFrame([("A",), ("a",), (" A",), ("F",), ("W",), (None,)], "g string")
    assert col_values(df.select(grade_points("g").alias("p")), "p") == [4, None, None, 0, None, None]
    gpas = spark.createDataFrame([(0.0,), (0.5,), (1.5,), (2.5,), (3.5,), (4.0,), (None,)], "g double")
    assert col_values(gpas.select(gpa_band("g").alias("b")), "b") == ["[0,1)", "[0,1)", "[1,2)", "[2,3)", "[3,4]", "[3,4]", None]
    assert col_values(gpas.select(gpa_band_legacy("g").alias("b")), "b") == ["[3,4]", "[0,1)", "[0,1)", "[1,2)", "[2,3)", "[3,4]", None]


def test_round_half_up_on_ratios(spark):
    df = spark.createDataFrame([(57, 200), (1, 8), (5, 8)], "n long, d long")
    out = col_values(df.select(round_half_up(F.col("n") / F.col("d"), 2).alias("r")), "r")
    assert out == [0.29, 0.13, 0.63]


def test_duplicate_rows_many_copies_of_one_id(spark, monkeypatch):
    from tablelens.operators import cleaning

    monkeypatch.setattr(cleaning, "_COPIES_PER_TASK", 3)
    rows = [(5, "g")] * 11 + [(2, "g"), (8, "g"), (8, "g"), (1, "h")]
    df = spark.createDataFrame(rows, "id long, k string")
    out = sorted((r.id, r.row_num) for r in duplicate_rows(df, ["k"], "id").collect())
    expected = [(5, n) for n in range(2, 13)] + [(8, 13), (8, 14)]
    assert out == expected


def test_group_quantile_hot_group_distributed(spark):
    from tablelens.operators.profiling import group_quantile

    rows = [("hot", float(i % 97)) for i in range(700)] + [("b", 1.0), ("b", 4.0), (None, 2.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    local = {r.g: r.q for r in group_quantile(df, ["g"], "v", 0.5, "q").collect()}
    spark.conf.set("tablelens.ranking.maxLocalRows", "0")
    try:
        spread = {r.g: r.q for r in group_quantile(df, ["g"], "v", 0.5, "q").collect()}
    finally:
        spark.conf.unset("tablelens.ranking.maxLocalRows")
    hot = sorted(float(i % 97) for i in range(700))
    assert local == spread
    assert local["hot"] == (hot[349] + hot[350]) / 2
    assert local["b"] == 2.5 and local[None] == 2.0 and "c" not in local


def test_strong_pairs_thresholds(spark):
    from tablelens.operators.correlation import strong_pairs

    rows = [("x", "x", 1.0), ("x", "y", -0.7), ("y", "x", -0.7), ("y", "y", 1.0), ("x", "z", None), ("z", "x", 0.5)]
    pairs = spark.createDataFrame(rows, "col_a string, col_b string, corr double")
    assert strong_pairs(pairs).count() == 2
    assert strong_pairs(pairs, absolute=True).count() == 4
    assert [tuple(r) for r in strong_pairs(pairs, absolute=True, unique_pairs=True).collect()] == [("x", "y", -0.7)]


def test_joins_above_the_broadcast_limit(spark):
    rows = [(1, "p", None), (2, "p", "z"), (3, "P ", "a"), (4, "q", None), (3, "P ", "a")]
    df = spark.createDataFrame(rows, "id long, k string, v string")
    spark.conf.set("tablelens.join.maxBroadcastBytes", "0")
    try:
        filled = sorted((r.id, r.v) for r in fill_from_siblings(df, "k", "v", "id").collect())
        dups = sorted((r.id, r.row_num) for r in duplicate_rows(df, ["k"], "id", fold_cols={"k"}).collect())
    finally:
        spark.conf.unset("tablelens.join.maxBroadcastBytes")
    assert filled == [(1, "z"), (2, "z"), (3, "a"), (3, "a"), (4, None)]
    assert dups == [(2, 2), (3, 3), (3, 4)]


def test_parse_date_tries_formats_in_order(spark):
    from tablelens.functions.dates import parse_date

    df = spark.createDataFrame([("2014-04-09",), ("April 9, 2014",), ("2014-02-30",), ("soon",), (None,)], "t string")
    out = col_values(df.select(parse_date("t", ["yyyy-MM-dd", "MMMM d, yyyy"]).alias("d")), "d")
    assert out == [dt.date(2014, 4, 9), dt.date(2014, 4, 9), None, None, None]


def test_pearson_against_numpy_with_and_without_gaps(spark):
    pick = np.random.default_rng(5)
    data = pick.normal(size=(200, 4)) * [1e-9, 1.0, 1e9, 1.0] + [0.0, 1e6, 0.0, 3.0]
    data[:, 2] += data[:, 0] * 1e18
    rows = [(*map(float, r[:3]), None if i % 7 == 0 else float(r[3]), 2.0) for i, r in enumerate(data)]
    found = pearson(spark.createDataFrame(rows, "a double, b double, c double, gaps double, same double"), ["a", "b", "c", "gaps", "same"])
    got = {(r.col_a, r.col_b): r.corr for r in found.collect()}
    assert len(got) == 25 and all(v is None for k, v in got.items() if "same" in k)
    full, kept = np.corrcoef(data[:, :3].T), np.corrcoef(data[np.arange(200) % 7 > 0].T)
    for i, a in enumerate("abc"):
        assert [got[a, b] for b in "abc"] == pytest.approx(list(full[i]), abs=1e-9)
        assert got[a, "gaps"] == got["gaps", a] == pytest.approx(kept[i, 3], abs=1e-9)


def test_encodings_of_a_frequent_value_joined_by_value(spark):
    spark.conf.set("tablelens.join.maxBroadcastBytes", "40")  # room for column k alone
    try:
        rows = [(i, "often" if i % 3 else f"v{i:04d}", None if i % 5 == 0 else "k") for i in range(3000)]
        found = encode_sorted(spark.createDataFrame(rows, "id long, t string, k string"), ["t", "k"], "id").collect()
    finally:
        spark.conf.unset("tablelens.join.maxBroadcastBytes")
    assert {r.id: (r.t, r.k) for r in found} == {i: (0 if i % 3 else i // 3 + 1, -1 if i % 5 == 0 else 0) for i in range(3000)}
    assert len(found) == 3000


def test_columns_of_many_different_values_are_not_broadcast(spark):
    entries = lambda c, n: spark.range(n).select(F.lit(c).alias("_col"), F.col("id").cast("string").alias("_val"), F.lit(1).alias("_n"))
    small, n = encoding._small_columns(entries("name", 30_000).union(entries("genre", 20)))
    assert small == {"genre"} and n == 30_000
