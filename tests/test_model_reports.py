"""Feature importance and model comparison against errors worked out by hand."""

from ratecraft.loans import MODEL_NODE_SCHEMA
from ratecraft.operators.monitoring import compare_errors, feature_importance
from ratecraft.operators.scoring import load_tree_ensemble, score_without_each


def test_feature_importance(spark):
    # x below 1 gives 1, anything else 2; a missing x counts as above.
    nodes = spark.createDataFrame([(0, 0, "x", 1.0, 1, 2, 2, None), (0, 1, None, None, None, None, None, 1.0),
                                   (0, 2, None, None, None, None, None, 2.0)], MODEL_NODE_SCHEMA)
    model = load_tree_ensemble(nodes, features=("x", "y"), base_score=0.0)
    rows = spark.createDataFrame([("a", 0.0, 5.0), ("b", 3.0, None), ("c", 0.0, 1.0), (None, 0.0, 1.0)], "uuid string, x double, y double")
    actuals = spark.sql("SELECT * FROM VALUES ('a', 1), ('a', 3), ('b', 4), ('c', NULL), (NULL, 9) AS t(member_id, int_rate)")
    scored = score_without_each(rows, model)
    got = {r.feature: tuple(r)[1:] for r in feature_importance(scored, actuals, model.features).collect()}
    # a: errors 0 and 4, without x 1 and 1; b: 4 either way.
    assert got == {"x": (3, 8 / 3, 2.0, 2), "y": (3, 8 / 3, 8 / 3, 0)}
    none = feature_importance(scored.limit(0), actuals, model.features).collect()
    assert sorted(tuple(r) for r in none) == [("x", 0, None, None, 0), ("y", 0, None, None, 0)]


def test_compare_errors(spark):
    scored = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 2.0), ("b", None, 1.0)], "uuid string, pred_int_rate float, new_pred float")
    actuals = spark.sql("SELECT * FROM VALUES ('a', 1, 'A1'), ('a', 3, NULL), ('b', 4, 'B1'), ('a', NULL, 'A1') AS t(member_id, int_rate, sub_grade)")
    got = {r.sub_grade: tuple(r)[1:] for r in compare_errors(scored, actuals, "sub_grade").collect()}
    assert got == {"A1": (2, 2.0, 1.0), None: (2, 2.0, 1.0), "B1": (0, None, None)}
