"""Analyses with rows worked out by hand, the back-test against a dense fit, and builds of one layer."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from claimwise import jobs
from claimwise.operators import analyses, backtest


def day(n):
    return None if n is None else datetime.date(2009, 1, 1) + datetime.timedelta(n)


def test_readmissions_skip_the_stay_itself(spark):
    # Made-up stays: (patient, claim, first day, last day).
    stays = [("A", "1", 0, 5), ("A", "2", 5, 5), ("A", "3", 40, 41), ("A", "4", None, 39),
             ("B", "1", 3, 3), ("B", "2", 3, 3), ("C", "1", 7, 7), ("D", "1", 1, None), ("D", "2", 2, 4)]
    table = spark.createDataFrame([(p, c, day(a), day(b)) for p, c, a, b in stays],
                                  "beneficiary_id string, claim_id string, claim_from_date date, "
                                  "claim_thru_date date")
    found = {(r.beneficiary_id, r.claim_id): (r.days_to_next, r.is_readmitted)
             for r in analyses.inpatient_readmissions(table).collect()}
    assert found == {("A", "1"): (0, True), ("A", "2"): (35, False), ("A", "3"): (None, False),
                     ("A", "4"): (1, True), ("B", "1"): (0, True), ("B", "2"): (0, True),
                     ("C", "1"): (None, False), ("D", "1"): (None, False), ("D", "2"): (None, False)}


def test_comorbidity_counts_patients_once(spark):
    rows = [("P1", "A"), ("P1", "B"), ("P1", "A"), ("P2", "A"), ("P2", " "), ("P3", "B"), ("P3", None),
            ("P4", "C"), ("P5", "")]
    table = spark.createDataFrame(rows, "beneficiary_id string, ccsr_category_1 string")
    assert [tuple(r) for r in analyses.condition_comorbidity(table).collect()] == [("A", "B", 1, 2, 2, 1.0)]


def test_equal_parameters_move_nobody(spark, data_dir):
    same = jobs.parameter_impact(spark, f"{data_dir}/odd", other=jobs.DEFAULT).collect()
    assert same and all(r.base_value == r.other_value for r in same)


def test_learned_weights_are_the_least_squares_fit(spark):
    # Made-up patient years; categories "7" and "8" always occur together.
    rng = np.random.default_rng(5)
    chosen = [sorted({"1", "2", "3"} & set(map(str, rng.integers(1, 9, 3)))) + (["7", "8"] if i % 5 == 0 else [])
              for i in range(200)]
    paid = [int(100 + 50 * len(c) + rng.integers(0, 40)) for c in chosen]
    table = spark.createDataFrame(list(zip(chosen, paid)), "hccs array<string>, paid long")
    weights = backtest.least_squares_weights(table)
    names = ["1", "2", "3", "7", "8"]
    dense = np.array([[1.0] + [float(n in c) for n in names] for c in chosen])
    best = dense @ np.linalg.lstsq(dense, np.array(paid, float), rcond=None)[0]
    mine = dense @ np.array([weights[backtest.BASE]] + [weights[n] for n in names])
    assert mine == pytest.approx(best, rel=1e-8)


def test_backtest_covers_every_patient_and_year(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = jobs.hcc_weight_backtest(spark, folder).collect()
    patients = jobs.stage_beneficiaries(spark, folder).count()
    assert {s: sum(r.pairs for r in rows if r.split == s) for s in ("fit", "holdout")} == {
        "fit": 2 * patients, "holdout": patients}
    error = {k: sum(r.pairs * r[k] ** 2 for r in rows if r.split == "fit") for k in ("rmse", "baseline_rmse")}
    assert error["rmse"] <= error["baseline_rmse"]


def test_one_layer_is_built_from_the_published_ones(spark, data_dir):
    folder = f"{data_dir}/odd"
    jobs.build_layer(spark, folder, layer="staging")
    staged = spark.sql("SHOW CREATE TABLE staging.stg_beneficiaries").first()[0]
    built = {r.relation_name: r for r in jobs.build_layer(spark, folder).collect()}
    assert spark.sql("SHOW CREATE TABLE staging.stg_beneficiaries").first()[0] == staged
    assert sum(r.tests_run for r in built.values()) == 18
    for name, row in built.items():
        assert spark.table(f"marts.{name}").count() == row.row_count
    assert built["mart_patient_risk_scores"].row_count == jobs.stage_beneficiaries(spark, folder).count()
    failed = spark.table("audit.marts_test_results").where("failures > 0").count()
    assert failed == sum(r.failed_tests for r in built.values())
