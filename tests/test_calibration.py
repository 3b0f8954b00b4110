"""The monotone correction and the ranges against plain versions."""

import random
from collections import defaultdict
from hashlib import md5

import pytest

from ratecraft.operators.calibration import calibration, correct, never_falling, prediction_ranges


def plain_fit(points):
    """At each place, the greatest over starts of the least mean over ends around it."""
    def mean(i, j):
        return sum(w * m for _, w, m in points[i:j]) / sum(w for _, w, _ in points[i:j])
    n = len(points)
    return [max(min(mean(i, j) for j in range(k + 1, n + 1)) for i in range(k + 1)) for k in range(n)]


@pytest.mark.parametrize("trend", [0.0, 0.2, 5.0, -0.2])
def test_fit_over_several_ranges(spark, trend):
    rng = random.Random(3)
    points = [(float(x), rng.randrange(1, 5), trend * x + rng.gauss(0, 3)) for x in range(60)]
    shuffled = rng.sample(points, len(points))
    df = spark.createDataFrame(shuffled, "x float, w long, m double")
    for ranges in (1, 7):
        got = [r.fit for r in never_falling(df, "x", "w", "m", "fit", ranges).orderBy("x").collect()]
        assert got == pytest.approx(plain_fit(points))


PREDICTIONS = "uuid string, cc_rating int, pred_int_rate float"


def test_calibration_and_later_predictions(spark):
    predictions = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 1, 10.0), ("b", 1, 11.0), ("c", 1, 12.5), ("d", 1, None), ("e", 1, float("nan")), (None, 1, 9.0), ("f", 1, 15.0)], PREDICTIONS)
    actuals = spark.sql("SELECT * FROM VALUES ('a', 12), ('b', 9), ('b', NULL), ('c', 14), ('c', 16), ('d', 1), ('e', 1), (NULL, 1), ('f', NULL) AS t(member_id, int_rate)")
    fitted = calibration(predictions, actuals)
    assert sorted(map(tuple, fitted.collect())) == [(10.0, 2, 12.0, 11.0), (11.0, 1, 9.0, 11.0), (12.5, 2, 15.0, 15.0)]
    later = spark.createDataFrame([(p,) for p in (3.0, 10.5, 12.25, 12.5, 99.0, None, float("nan"))], "pred_int_rate float")
    got = {repr(r.pred_int_rate): r.calibrated_rate for r in correct(later, fitted).collect()}
    assert got == {"3.0": 11.0, "10.5": 11.0, "12.25": 11.0, "12.5": 15.0, "99.0": 15.0, "None": None, "nan": None}
    assert calibration(predictions.limit(0), actuals).collect() == []
    assert {r.calibrated_rate for r in correct(later, fitted.limit(0)).collect()} == {None}


def test_ranges_come_from_the_other_half(spark):
    rng = random.Random(5)
    rows = [(f"k{rng.randrange(150)}", rng.choice([None, 500, 610]), rng.choice([None, 10.0, 11.5, 12.0])) for _ in range(200)] + [("alone", 7, 9.0)]
    rates = [(f"k{rng.randrange(150)}", rng.choice([None, 9.0, 10.5, 12.25, 13.0])) for _ in range(200)]
    errors = defaultdict(list)
    for key, rating, predicted in rows:
        for other, rate in rates:
            if key == other and None not in (predicted, rate):
                errors[md5(key.encode()).hexdigest()[0] < "8", rating].append(abs(rate - predicted))

    def plain(key, rating, predicted):
        known = sorted(errors[md5(key.encode()).hexdigest()[0] >= "8", rating])
        rank = -(-9 * (len(known) + 1) // 10)
        if predicted is None or rank > len(known):
            return key, rating, predicted, None, None
        return key, rating, predicted, predicted - known[rank - 1], predicted + known[rank - 1]

    got = prediction_ranges(spark.createDataFrame(rows, PREDICTIONS), spark.createDataFrame(rates, "member_id string, int_rate double")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((plain(*r) for r in rows), key=repr)
