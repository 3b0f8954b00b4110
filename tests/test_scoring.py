import json
import math

import numpy as np
import pytest
from edge import EXPECTED, STAND_IN_NODES, edge_loans, stand_in_model
from pyspark.sql import functions as F

from ratecraft.loans import FEATURES, MODEL_NODE_SCHEMA
from ratecraft.operators import monitoring as mon
from ratecraft.operators.features import feature_table
from ratecraft.operators.requests import request_features_json, score_requests
from ratecraft.operators.scoring import InvalidModel, leaf_contributions, load_tree_ensemble, score
from ratecraft.sources.requests import json_records


def test_batch_predictions_match_hand_computed(spark):
    model = load_tree_ensemble(stand_in_model(spark))
    got = {r["uuid"]: r["pred_int_rate"] for r in score(feature_table(edge_loans(spark)), model).collect()}
    assert got == {k: v[4] for k, v in EXPECTED.items()}


def test_mse_over_fanned_out_join(spark):
    loans = edge_loans(spark)
    model = load_tree_ensemble(stand_in_model(spark))
    preds = score(feature_table(loans), model)
    acts = loans.select("member_id", "int_rate")
    assert mon.prediction_actual_pairs(preds, acts).count() == 8
    value = mon.model_mse(preds, acts, "2024-01-01", "p", "a").first().VALUE
    assert value == pytest.approx(6.75 / 7)


def test_pair_free_mse_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    # Made-up keys: one hot key repeated on both sides, NULLs on both sides.
    preds = [("hot", rng.choice([None, 10.0, 12.5]) if i % 7 else None) for i in range(300)]
    preds += [(f"k{i}", 9.0 + i % 5) for i in range(50)] + [(None, 1.0)]
    acts = [("hot", rng.choice([None, 11.0, 14.25]), "A1" if i % 2 else None) for i in range(200)]
    acts += [(f"k{i}", 8.5 + i % 3 if i % 4 else None, "B2") for i in range(60)] + [(None, 3.0, "C")]
    p = spark.createDataFrame(preds, "uuid string, pred_int_rate float")
    a = spark.createDataFrame(acts, "member_id string, int_rate double, sub_grade string")
    brute = {}
    for k1, pv in preds:
        for k2, av, sg in acts:
            if k1 is not None and k1 == k2:
                n, s2 = brute.get(sg, (0, 0.0))
                ok = pv is not None and av is not None
                brute[sg] = (n + ok, s2 + ((av - pv) ** 2 if ok else 0.0))
    got = {r.sub_grade: (r.pairs, r.mse) for r in mon.error_by(p, a, "sub_grade").collect()}
    assert set(got) == set(brute)
    for sg, (n, s2) in brute.items():
        assert got[sg][0] == n
        assert (got[sg][1] is None) if n == 0 else got[sg][1] == pytest.approx(s2 / n, rel=1e-9)
    total_n = sum(n for n, _ in brute.values())
    total = mon.model_mse(p, a, "2024-01-01", "p", "a").first().VALUE
    assert total == pytest.approx(sum(s2 for _, s2 in brute.values()) / total_n, rel=1e-9)


def test_no_matching_keys_gives_null_mse(spark):
    loans = edge_loans(spark)
    model = load_tree_ensemble(stand_in_model(spark))
    preds = score(feature_table(loans), model)
    acts = loans.select(F.concat(F.lit("x"), "member_id").alias("member_id"), "int_rate")
    row = mon.model_mse(preds, acts, "2024-01-01", "p", "a").first()
    assert row.VALUE is None and row.INDICATER == "MSE"


def test_leaf_contributions_add_up(spark):
    model = load_tree_ensemble(stand_in_model(spark))
    ft = feature_table(edge_loans(spark))
    leaves = leaf_contributions(ft, model)
    sums = {r["uuid"]: 0.5 + r["s"] for r in leaves.groupBy("uuid").agg(F.sum("leaf").alias("s")).collect()}
    assert sums == {k: v[4] for k, v in EXPECTED.items()}
    assert leaves.count() == 7 * 3


# Request bodies made up for the test: the rating takes tree 0's first leaf (16), the ratio
# lies below tree 1's threshold (-0.25) and renting adds 0.75, so with the base 0.5 it scores 17.
BODIES = {
    "ok": dict.fromkeys(FEATURES, 0) | {"loan_amnt": 6200, "term": 48, "annual_inc": 31000.0,
                                         "debt_inc_ratio": 0.05, "cc_rating": 450, "home_rent": 1},
}


def body(**changes):
    d = dict(BODIES["ok"])
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_request_checks_in_order(spark):
    reordered = json.dumps(dict(reversed(list(BODIES["ok"].items()))) | {"extra": "x" * 5000})
    cases = [
        ("valid", body(), None),
        ("reordered_extra", reordered, None),
        ("explicit_null", body(term=None), None),
        ("text_number", body(term="60"), "not_number"),
        ("word", body(term="sixty"), "not_number"),
        ("absent", body(term=KeyError), "missing_key"),
        ("upper_key", body(term=KeyError).replace('"cc_rating"', '"CC_RATING"'), "missing_key"),
        ("cut", body()[:-5], "not_object"),
        ("empty", "", "not_object"),
        ("array", "[" + body() + "]", "not_object"),
        ("multiline", body().replace(", ", ",\n  "), None),
        ("space_around", "  " + body() + "\n", None),
        ("text_after", body() + " xyz", "not_object"),
        ("brace_after", body() + "}", "not_object"),
        ("object_after", body() + body(), "not_object"),
        ("list_after", body() + "," + body(), "not_object"),
        ("closed_early", body() + ',"end"', "not_object"),
        ("repeated_key", body()[:-1] + ', "term": 12}', "not_object"),
    ]
    df = spark.createDataFrame([(n, "c", None, b) for n, b, _ in cases],
                               "request_id string, client_id string, received_at timestamp, body string")
    model = load_tree_ensemble(stand_in_model(spark))
    got = {r["request_id"]: r for r in score_requests(df, model).collect()}
    for name, _, err in cases:
        assert got[name]["error"] == err, name
        if err is None:
            assert got[name]["pred_int_rate"] is not None
        else:
            assert got[name]["pred_int_rate"] is None and got[name]["prediction_text"] is None
    assert got["valid"]["pred_int_rate"] == 17.0 and got["valid"]["prediction_text"] == "17.0"
    # An explicit null scores as missing: cc_rating 450 -> tree 0 leaf 16, ratio 0.05 -> -0.25, rent 0.75.
    assert got["explicit_null"]["pred_int_rate"] == 17.0


def test_batch_and_request_scoring_agree(spark):
    model = load_tree_ensemble(stand_in_model(spark))
    scored = score(feature_table(edge_loans(spark)), model)
    parsed = json_records(request_features_json(scored.withColumnRenamed("pred_int_rate", "batch")),
                          keep=("uuid", "batch"))
    assert parsed.where(F.col("error").isNotNull()).count() == 0
    again = score(parsed.drop("error"), model, output="req")
    assert again.where(~F.col("batch").eqNullSafe(F.col("req"))).count() == 0


def test_float32_tie_goes_to_no_branch():
    nodes = np.array([0.7], dtype=np.float64)
    assert not np.float32(nodes[0]) < np.float32(0.7)


def test_dead_end_paths_give_null(spark):
    broken = [r for r in STAND_IN_NODES if not (r[0] == 1 and r[1] == 2)]  # tree 1 loses a leaf
    model = load_tree_ensemble(spark.createDataFrame(broken, MODEL_NODE_SCHEMA))
    got = {r["uuid"]: r["pred_int_rate"] for r in score(feature_table(edge_loans(spark)), model).collect()}
    assert got["e7"] is None and got["e2"] is not None  # e7 takes the lost branch (0.7 is not below 0.7)
    with pytest.raises(InvalidModel):
        load_tree_ensemble(spark.createDataFrame(broken, MODEL_NODE_SCHEMA), strict=True)


def test_unknown_feature_is_an_error(spark):
    bad = [(0, 0, "no_such_feature", 1.0, 1, 2, 1, None), (0, 1, None, None, None, None, None, 1.0),
           (0, 2, None, None, None, None, None, 2.0)]
    with pytest.raises(InvalidModel):
        load_tree_ensemble(spark.createDataFrame(bad, MODEL_NODE_SCHEMA))


def test_model_size_is_checked(spark):
    with pytest.raises(InvalidModel):
        load_tree_ensemble(stand_in_model(spark), max_nodes=5)


def test_prediction_text_round_trips(spark):
    model = load_tree_ensemble(stand_in_model(spark))
    rows = score(feature_table(edge_loans(spark)), model, text_output="t").collect()
    for r in rows:
        assert np.float32(float(r.t)) == np.float32(r.pred_int_rate) and "." in r.t
        assert not math.isnan(r.pred_int_rate)
    from ratecraft.operators.scoring import float32_text
    values = np.array([17.0, 9.984375, 0.1, 1e10, np.nan, 2.0 ** -20], dtype=np.float32)
    texts = float32_text(values)
    assert texts[:5] == ["17.0", "9.984375", "0.1", "10000000000.0", None]
    assert np.float32(texts[5]) == values[5] and "e" not in texts[5]


def random_trees(rng, trees: int = 20, depth: int = 5):
    """A made-up node table: thresholds that values hit exactly, missing values on either side, some broken branches."""
    rows = []
    for tree in range(trees):
        level, free = [0], 1
        for d in range(depth + 1):
            following = []
            for node in level:
                if d == depth or (d and rng.random() < 0.2):
                    rows.append((tree, node, None, None, None, None, None, rng.randrange(-8, 9) / 4))
                    continue
                yes, no = free, free + 1
                free += 2
                following += [yes, no]
                feature = None if rng.random() < 0.03 else rng.choice(FEATURES[:6])
                threshold = None if rng.random() < 0.03 else float(rng.randrange(6))
                rows.append((tree, node, feature, threshold, yes, no, rng.choice([yes, no, no, 999 if rng.random() < 0.1 else yes]), None))
            level = following
    return rows


def test_leaf_bits_find_the_leaves_of_a_walk(spark):
    import random
    rng = random.Random(5)
    model = load_tree_ensemble(spark.createDataFrame(random_trees(rng), MODEL_NODE_SCHEMA))
    values = [math.nan, -math.inf, math.inf, -0.0, *range(6), 2.5]
    x = np.array([[rng.choice(values) for _ in FEATURES] for _ in range(1500)], dtype=np.float32)
    assert model.leaf_bits is not None
    assert (model.predict(x)[1] == model.walk(x)).all()


def test_cycles_and_wide_trees_are_walked(spark):
    cycle = [(0, 0, "term", 1.0, 0, 1, 1, None), (0, 1, None, None, None, None, None, 2.0)]
    assert load_tree_ensemble(spark.createDataFrame(cycle, MODEL_NODE_SCHEMA)).leaf_bits is None
    chain = [row for i in range(0, 160, 2) for row in (
        (0, i, "term", float(i), i + 1, i + 2, i + 1, None), (0, i + 1, None, None, None, None, None, float(i)))]
    model = load_tree_ensemble(spark.createDataFrame([*chain, (0, 160, None, None, None, None, None, 160.0)], MODEL_NODE_SCHEMA))
    x = np.full((3, len(FEATURES)), np.nan, dtype=np.float32)
    x[:, FEATURES.index("term")] = [-1, 9, 1000]
    assert model.leaf_bits is None and model.predict(x)[0].tolist() == [0.5, 10.5, 160.5]


def test_key_columns_pass_python_once_a_row(spark):
    rows = leaf_contributions(feature_table(edge_loans(spark)), load_tree_ensemble(stand_in_model(spark)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("MapInArrow")
