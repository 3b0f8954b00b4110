from collections import Counter

from ratecraft.operators import quality

# Made-up rows: repeated keys, exact repeats, NULL keys and NULL values.
ROWS_A = [("k1", "x", None), ("k1", "x", None), ("k1", "y", "1"), ("k2", "z", "2"), (None, "n", None),
          ("k3", None, None)]
ROWS_B = [("k1", "x", None), ("k2", "z", "3"), (None, "n", None), (None, "n", None), ("k4", "w", "4")]
SCHEMA = "member_id string, a string, b string"


def test_duplicate_keys_and_overlap(spark):
    a = spark.createDataFrame(ROWS_A, SCHEMA)
    b = spark.createDataFrame(ROWS_B, SCHEMA)
    got = {(r.member_id, r.rows, r.distinct_rows) for r in quality.duplicate_keys(a).collect()}
    assert got == {("k1", 3, 2)}
    ca, cb = Counter(ROWS_A), Counter(ROWS_B)
    want = {(row[0], ca[row], cb[row]) for row in ca if row in cb}
    got = {(r.member_id, r.rows_a, r.rows_b) for r in quality.source_overlap(a, b).collect()}
    assert got == want == {("k1", 2, 1), (None, 1, 2)}


def test_snapshot_diff_statuses(spark):
    before = spark.createDataFrame([("k1", "x"), ("k1", "x"), ("k2", "y"), ("k3", None)], "member_id string, v string")
    after = spark.createDataFrame([("k1", "x"), ("k2", "y"), ("k3", None), ("k4", "z"), (None, "q")],
                                  "member_id string, v string")
    got = {(r.member_id, r.status, r.rows_before, r.rows_after) for r in quality.snapshot_diff(before, after).collect()}
    assert got == {("k1", "changed", 2, 1), ("k4", "added", 0, 1)}
    gone = quality.snapshot_diff(after, before).where("status = 'removed'").collect()
    assert [(r.member_id, r.rows_before) for r in gone] == [("k4", 1)]


def test_column_profile_counts(spark):
    df = spark.createDataFrame([("a", " "), ("a", None), (None, "\t"), ("b", "b")], "x string, y string")
    got = {r.column_name: (r.position, r.rows, r.nulls, r.blanks, r.distinct_values)
           for r in quality.column_profile(df).collect()}
    assert got == {"x": (1, 4, 1, 0, 2), "y": (2, 4, 1, 2, 3)}


def test_top_titles_normalise(spark):
    # Made-up employment titles differing in case, spacing and Unicode form.
    titles = ["Nurse", " nurse ", "NURSE", "Café Owner", "café  owner", "Straße", "STRASSE", None, "  "]
    df = spark.createDataFrame([(t,) for t in titles], "emp_title string")
    got = [(r["rank"], r.title, r.rows) for r in quality.top_titles(df, k=2).collect()]
    assert got == [(1, "nurse", 3), (2, "café owner", 2)] or got == [(1, "nurse", 3), (2, "strasse", 2)]
    full = {r.title: r.rows for r in quality.top_titles(df, k=20).collect()}
    assert full == {"nurse": 3, "café owner": 2, "strasse": 2}


def test_population_stability(spark):
    import random
    rng = random.Random(3)
    base = spark.createDataFrame([(rng.gauss(0, 1), float(i % 2)) for i in range(4000)], "x double, flag double")
    same = spark.createDataFrame([(rng.gauss(0, 1), float(i % 2)) for i in range(4000)], "x double, flag double")
    moved = spark.createDataFrame([(rng.gauss(1.5, 1), None) for i in range(4000)], "x double, flag double")
    stable = {r.feature: r.psi for r in quality.population_stability(base, same, ["x", "flag"]).collect()}
    drift = {r.feature: r.psi for r in quality.population_stability(base, moved, ["x", "flag"]).collect()}
    assert stable["x"] < 0.05 and stable["flag"] < 0.01
    assert drift["x"] > 0.5 and drift["flag"] > 1.0


def test_schema_comparison(spark):
    from ratecraft.operators.prepare import schema_comparison
    left = spark.createDataFrame([], "a string, b decimal(38,9), c int")
    right = spark.createDataFrame([], "a string, B decimal(38,9)")
    got = [tuple(r) for r in schema_comparison(left, right).collect()]
    assert got == [(1, "a", "string", "a", "string", True, True),
                   (2, "b", "decimal(38,9)", "B", "decimal(38,9)", False, True),
                   (3, "c", "int", None, None, False, False)]


def test_surrogate_keys_are_fresh_v4_uuids(spark):
    import re
    from edge import edge_loans

    from ratecraft.operators.prepare import surrogate_key
    loans = edge_loans(spark)
    keyed = surrogate_key(loans).collect()
    ids = [r.member_id for r in keyed]
    assert len(set(ids)) == len(ids) == loans.count()
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
    assert sorted(tuple(r)[1:] for r in keyed) == sorted(tuple(r)[1:] for r in loans.collect())


def test_hashed_keys_are_reproducible(spark):
    import hashlib

    from ratecraft.operators.prepare import hashed_key
    df = spark.createDataFrame([(" 101 ",), ("101",), ("\t7",), (None,)], "id string")
    got = [r.member_id for r in hashed_key(df).collect()]
    h = lambda s: hashlib.md5(s.encode()).hexdigest()
    assert got == [h("101"), h("101"), h("7"), None]
    again = {(r.id, r.member_id) for r in hashed_key(df.repartition(3)).collect()}
    assert again == set(zip([" 101 ", "101", "\t7", None], got))


def test_histogram_bins(spark):
    from ratecraft.operators.monitoring import prediction_histogram
    df = spark.createDataFrame([(10.0,), (9.984375,), (9.5,), (0.25,), (10.49,)], "pred_int_rate float")
    got = sorted((r.bin_start, r.predictions) for r in prediction_histogram(df).collect())
    assert got == [(0.0, 1), (9.5, 2), (10.0, 2)]
