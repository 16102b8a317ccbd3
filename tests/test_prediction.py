"""Readmission features and outcomes, worked out by hand."""

import math

from careworks.plans.prediction import learn_returns, score_returns, visit_features
from tests.rows import d


def _visits(spark, rows):
    return spark.createDataFrame([(v, p, day and d(day)) for v, p, day in rows],
                                 "visit_id string, patient_id string, appointment_date date")


def test_features_look_back_and_outcomes_look_30_days_ahead(spark):
    visits = _visits(spark, [
        ("V1", "A", "2025-01-01"), ("V3", "A", "2025-01-31"), ("V2", "A", "2025-01-31"), ("V4", "A", "2025-03-03"),
        ("V5", "B", "2025-01-01"), (None, "B", "2025-01-02"), ("V6", None, "2025-01-02"), ("V7", "B", None)])
    records = spark.createDataFrame([("A", d("2025-01-31")), ("A", d("2025-01-31")), ("A", d("2025-02-01")),
                                     ("C", d("2025-01-01")), (None, None)], "patient_id string, record_date date")
    found = {r.visit_id: r for r in visit_features(visits, [records, records]).collect()}
    # 30 days later counts, 31 do not; a later visit of the same day does.
    assert {v: r.returned_within_30_days for v, r in found.items()} == {
        "V1": True, "V2": True, "V3": False, "V4": False, "V5": False}
    counts = {v: tuple(round(math.expm1(x)) for x in (r.earlier_visits, r.recent_visits, r.days_since_visit, r.recent_records))
              for v, r in found.items()}
    assert counts == {"V1": (0, 0, 3650, 0), "V2": (1, 1, 30, 4), "V3": (1, 1, 30, 4), "V4": (3, 3, 31, 6),
                      "V5": (0, 0, 3650, 0)}


def test_frequent_visitors_score_higher_and_later_visits_do_not_teach(spark):
    often = [(f"O{k:02}", "O", f"2024-{k // 2 + 1:02}-{k % 2 * 14 + 1:02}") for k in range(24)]
    seldom = [(f"S{p}{y}", f"S{p}", f"{y}-06-01") for p in range(8) for y in (2022, 2023, 2024)]
    features = visit_features(_visits(spark, often + seldom), [])
    scores = {r.visit_id: r.readmission_probability
              for r in score_returns(features, learn_returns(features, "2024-07-01")).collect()}
    assert len(scores) == 48 and all(0 <= s <= 1 for s in scores.values())
    assert scores["O20"] > 0.5 > scores["S02024"]
    assert learn_returns(features, "2022-01-01") is None
    assert {r.readmission_probability for r in score_returns(features, None).collect()} == {0.5}
