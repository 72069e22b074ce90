"""Hand-made cases for the column functions and table operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.codes import ACCIDENT_DEFAULTS, LOCATION_DEFAULTS, impute, time_slot
from crashlens.functions.parsing import (
    decimal_comma_double,
    hour_of,
    lenient_int,
    minute_of,
)
from crashlens.operators import aggregates, cleaning, features, merge, metrics, rankings, rollups
from crashlens.sources.schemas import RAW_COLUMNS, raw_schema


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([
        T.StructField(name, T.StringType())]))


def _raw(spark, table, rows):
    cols = RAW_COLUMNS[table]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, raw_schema(table))


def test_lenient_int(spark):
    cases = {"05": 5, " -1": -1, "+3": 3, "1.9": 1, "-1.9": -1, ".5": 0, "7.": 7,
             None: None, "": None, ".": None, "abc": None, "1,5": None, "1e2": None,
             "2147483648": None, "1 2": None, " 4 ": 4, "3.0": 3, "-.5": 0}
    df = _one_col(spark, list(cases))
    got = {r["v"]: r["x"] for r in df.select("v", lenient_int("v").alias("x")).collect()}
    assert got == cases


def test_time_parts_read_a_bare_point_as_zero(spark):
    df = _one_col(spark, [".:.", "7:", "0730", "24:10", " 08:15", None, ":", "12:30:45"], "hrmn")
    got = {r["hrmn"]: (r["h"], r["m"]) for r in df.select(
        "hrmn", hour_of("hrmn").alias("h"), minute_of("hrmn").alias("m")).collect()}
    assert got == {".:.": (0, 0), "7:": (7, None), "0730": (None, None), "24:10": (24, 10),
                   " 08:15": (8, 15), None: (None, None), ":": (None, None),
                   "12:30:45": (12, 30)}


def test_decimal_comma(spark):
    cases = {"48,85": 48.85, "-1,5": -1.5, " ": None, "1,2,3": None, "-": None, "0,0": 0.0,
             "47.5": 47.5, None: None, "": None, "1e3": 1000.0, "NaN": None}
    df = _one_col(spark, list(cases))
    got = {r["v"]: r["x"] for r in df.select("v", decimal_comma_double("v").alias("x")).collect()}
    assert got == cases


def test_time_slots_bounds(spark):
    hours = [0, 5, 6, 8, 9, 11, 12, 13, 14, 16, 17, 19, 20, 23, 24, -1, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r["s"] for r in df.select(time_slot("h").alias("s")).collect()]
    assert got == ["nuit", "nuit", "matin_trafic", "matin_trafic", "matinee", "matinee", "midi",
                   "midi", "apres_midi", "apres_midi", "soir_trafic", "soir_trafic", "soiree",
                   "soiree", "inconnu", "inconnu", "inconnu"]


def test_calendar(spark):
    rows = [("1", "6", "5", "2023"), ("2", "7", "5", "2023"), ("3", "8", "5", "2023"),
            ("4", "30", "2", "2023"), ("5", "6", "5", "23"), ("6", "31", "4", "2023"),
            ("7", "0", "5", "2023"), ("8", None, "5", "2023"), ("9", "29", "2", "2024")]
    df = spark.createDataFrame(rows, "Num_Acc string, jour string, mois string, an string")
    typed = cleaning.clean_code_columns(df, ("jour", "mois", "an"))
    got = {r["Num_Acc"]: (r["jour_semaine"], r["weekend"])
           for r in cleaning.derive_calendar(typed).collect()}
    assert got == {"1": (7, 1), "2": (1, 1), "3": (2, 0), "4": (None, 0), "5": (None, 0),
                   "6": (None, 0), "7": (None, 0), "8": (None, 0), "9": (5, 0)}


def test_accident_defaults(spark):
    df = spark.createDataFrame([(-1, -1, -1, -1, -1), (0, 0, 0, 0, 0),
                                (None, None, None, None, None)],
                               "lum int, atm int, col int, int int, agg int")
    out = df.select(*[impute(c, s, d).alias(c)
                      for c, (s, d) in ACCIDENT_DEFAULTS.items()])
    got = [tuple(r[c] for c in ("lum", "atm", "col", "int", "agg")) for r in out.collect()]
    assert got == [(1, 1, 7, -1, -1), (1, 0, 0, 1, 2), (1, 1, 7, 1, 2)]


def test_location_defaults(spark):
    cols = ("catr", "circ", "prof", "plan", "surf", "infra", "situ", "nbv", "vma")
    rows = [{"Num_Acc": "a", **{c: "-1" for c in cols}},
            {"Num_Acc": "b"},
            {"Num_Acc": "c", "nbv": "3.9", "vma": "0", "catr": " 2"}]
    out = cleaning.clean_locations(_raw(spark, "lieux", rows))
    got = {r["Num_Acc"]: tuple(r[c] for c in cols) for r in out.collect()}
    assert got["a"] == (-1, 0, 1, 1, 1, 0, 1, -1, -1)
    assert got["b"] == (0, 0, 1, 1, 1, 0, 1, 2, 50)
    assert got["c"][0] == 2 and got["c"][7] == 3 and got["c"][8] == 50
    assert set(LOCATION_DEFAULTS) == set(cols)


PERSON_CASES = {
    "a": (["2"], 2, (1, 0, 0), 1),
    "b": (["1", "3"], 3, (0, 1, 0), 1),
    "c": (["1", "4"], 4, (0, 0, 1), 0),
    "d": (["2", "4"], 4, (1, 0, 1), 0),
    "e": (["1", "1"], 1, (0, 0, 0), 1),
    "f": (["-1"], -1, (0, 0, 0), 1),
    "g": ([None], None, (0, 0, 0), 0),
}


def test_severity_label_rule(spark):
    rows = [{"Num_Acc": k, "id_usager": f"{k}{i}", "grav": g}
            for k, (gravs, *_rest) in PERSON_CASES.items() for i, g in enumerate(gravs)]
    labelled = rollups.label_severity(rollups.person_rollup(_raw(spark, "usagers", rows)))
    got = {r["Num_Acc"]: r for r in labelled.collect()}
    for k, (gravs, gmax, (killed, hosp, light), grave) in PERSON_CASES.items():
        r = got[k]
        assert (r["gravite_max"], r["nb_tues"], r["nb_hospitalises"], r["nb_blesses_legers"],
                r["accident_grave"], r["nb_usagers"]) == (gmax, killed, hosp, light, grave,
                                                          len(gravs))
    any_severe = rollups.label_severity(rollups.person_rollup(_raw(spark, "usagers", rows)),
                                        "any_severe")
    got = {r["Num_Acc"]: r["accident_grave"] for r in any_severe.collect()}
    assert got == {"a": 1, "b": 1, "c": 0, "d": 1, "e": 0, "f": 0, "g": 0}


def test_vehicle_rollup_cases(spark):
    cases = {"a": ["07", "13", "34", "1"], "b": ["12", "18", "29", "35"], "c": ["7", "7", None],
             "d": [None]}
    rows = [{"Num_Acc": k, "id_vehicule": f"{k}{i}", "catv": c}
            for k, cats in cases.items() for i, c in enumerate(cats)]
    out = {r["Num_Acc"]: r for r in rollups.vehicle_rollup(_raw(spark, "vehicules", rows)).collect()}
    def summary(r):
        return (r["nb_vehicules"], list(r["types_vehicules"]), r["catv_max"], r["nb_vl"],
                r["nb_pl"], r["nb_2rm"], r["nb_velo"], r["has_pl"])
    assert summary(out["a"]) == (4, [1, 7, 13, 34], 34, 1, 1, 1, 1, 1)
    assert summary(out["b"]) == (4, [12, 18, 29, 35], 35, 0, 0, 0, 0, 0)
    assert summary(out["c"]) == (3, [7, 7], 7, 2, 0, 0, 0, 0)
    assert summary(out["d"]) == (1, [], None, 0, 0, 0, 0, 0)
    counts = {r["Num_Acc"]: r for r in rollups.vehicle_rollup(
        _raw(spark, "vehicules", rows), with_types=False).collect()}
    assert all(counts[k]["nb_vehicules"] == out[k]["nb_vehicules"] for k in cases)


def test_vehicle_rollup_of_a_large_accident(spark):
    rows = [{"Num_Acc": "big", "id_vehicule": str(i), "catv": str(7 if i % 3 else 15)}
            for i in range(3000)]
    r = rollups.vehicle_rollup(_raw(spark, "vehicules", rows)).first()
    assert r["nb_vehicules"] == 3000 and r["nb_pl"] == 1000 and r["nb_vl"] == 2000
    assert list(r["types_vehicules"]) == [7] * 2000 + [15] * 1000


def test_merge_cases(spark):
    acc = _raw(spark, "caracteristiques", [{"Num_Acc": k, "hrmn": "10:00"} for k in "abcd"])
    loc = _raw(spark, "lieux", [{"Num_Acc": "a", "catr": "1"}, {"Num_Acc": "a", "catr": "2"},
                               {"Num_Acc": "c", "catr": None}, {"Num_Acc": "z", "catr": "3"}])
    veh = _raw(spark, "vehicules", [{"Num_Acc": "a", "id_vehicule": "1", "catv": "7"},
                                   {"Num_Acc": "z", "id_vehicule": "2", "catv": "7"}])
    per = _raw(spark, "usagers", [{"Num_Acc": k, "id_usager": k, "grav": "4"} for k in "abcz"])
    merged = merge.merge_accidents({"caracteristiques": acc, "lieux": loc, "vehicules": veh,
                                    "usagers": per})
    rows = merged.collect()
    assert len(merged.columns) == 50
    by = {}
    for r in rows:
        by.setdefault(r["Num_Acc"], []).append(r)
    assert sorted(by) == ["a", "b", "c"]
    assert sorted(r["catr"] for r in by["a"]) == [1, 2]
    assert by["b"][0]["catr"] is None and by["b"][0]["vma"] is None
    assert by["c"][0]["catr"] == 0
    assert by["b"][0]["nb_vehicules"] == 0 and by["b"][0]["has_pl"] == 0
    assert by["b"][0]["catv_max"] is None
    with_types = merge.merge_accidents({"caracteristiques": acc, "lieux": loc, "vehicules": veh,
                                        "usagers": per}, include_types=True)
    assert len(with_types.columns) == 51


def test_rate_rounding_divides_first(spark):
    rows = [("x", 1 if i < 1 else 0) for i in range(32)] + [("y", 1 if i < 23 else 0)
                                                             for i in range(160)]
    df = spark.createDataFrame(rows, "f string, accident_grave int")
    got = {r["f"]: r["taux_gravite"] for r in aggregates.severity_rate_table(df, "f").collect()}
    assert got == {"x": 3.13, "y": 14.37}


def test_department_minimum_size(spark):
    rows = [("49", 1)] * 49 + [("50", 0)] * 50
    df = spark.createDataFrame(rows, "dep string, accident_grave int")
    got = [r["dep"] for r in rankings.top_departments_by_rate(df).collect()]
    assert got == ["50"]


def test_index_order_and_one_hot_width(spark):
    df = spark.createDataFrame([("x", s) for s in ["b", "a", "c", "c"]],
                               "Num_Acc string, tranche_horaire string")
    idx = {r["tranche_horaire"]: r["slot_index"] for r in features.index_time_slots(df).collect()}
    assert idx == {"c": 0.0, "a": 1.0, "b": 2.0}
    hot = features.one_hot_time_slots(df).collect()
    assert all(len(r["one_hot"]) == 4 and sum(r["one_hot"]) == 1.0 for r in hot)


def test_published_confusion_vector(spark):
    rows = [(0, 0)] * 9696 + [(0, 1)] * 492 + [(1, 0)] * 2754 + [(1, 1)] * 1230
    scored = spark.createDataFrame(rows, "label int, prediction int")
    acc = metrics.accuracy(scored).first()["accuracy"]
    w = metrics.weighted_metrics(scored).first()
    s = metrics.severe_class_diagnostics(scored).first()
    assert acc == pytest.approx(0.770957, abs=1e-6)
    assert (w["weighted_precision"], w["weighted_recall"], w["weighted_f1"]) == pytest.approx(
        (0.760660, 0.770957, 0.737001), abs=1e-6)
    assert (s["precision"], s["recall"], s["f1"]) == pytest.approx(
        (0.714286, 0.308735, 0.431125), abs=1e-6)
    assert s["false_alarm_rate"] == pytest.approx(492 / (492 + 9696))
    assert s["miss_rate"] == pytest.approx(2754 / (2754 + 1230))
    assert s["majority_accuracy"] == pytest.approx((9696 + 492) / 14172)


def test_roc_auc_exact_with_ties_and_many_scores(spark):
    rows = [(i % 7 / 7.0, 1 if (i * 37) % 11 < 5 else 0) for i in range(2000)]
    rows += [(0.5, 1), (0.5, 0)]
    scored = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    r = metrics.roc_auc(scored, ranges=4).first()
    assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
    assert r["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    flipped = metrics.roc_auc(scored.withColumn("score", -F.col("score")), ranges=3).first()
    assert flipped["auc"] == pytest.approx(1 - r["auc"], abs=1e-12)


def test_roc_auc_without_negatives_is_null(spark):
    scored = spark.createDataFrame([(0.1, 1), (0.2, 1)], "score double, label int")
    assert metrics.roc_auc(scored).first()["auc"] is None


def test_best_model_tie_goes_to_earliest(spark):
    df = spark.createDataFrame([("RandomForest", 0.7), ("LogisticRegression", 0.8),
                                ("DecisionTree", 0.8)], "model string, accuracy double")
    r = rankings.best_model(df).first()
    assert r["model"] == "LogisticRegression" and r["accuracy_pct"] == pytest.approx(80.0)


def test_calibration_bands_cover_all_rows(spark):
    rows = [(i / 1000.0, 1 if (i * 7919) % 1000 < i else 0) for i in range(1000)]
    scored = spark.createDataFrame(rows, "proba_accident_grave double, label int")
    bands = metrics.calibration_table(scored).collect()
    assert sum(r["rows"] for r in bands) == 1000
    assert len(bands) == 10
    means = [r["mean_probability"] for r in bands]
    assert means == sorted(means)
    assert all(abs(r["mean_probability"] - r["observed_share"]) < 0.2 for r in bands)
