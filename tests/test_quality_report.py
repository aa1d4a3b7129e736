"""The report of declared data tests, on relations made up with known violations."""

from __future__ import annotations

import pytest

from claimwise.operators import quality


def empty_relations(spark):
    """Every tested relation with its tested columns and no rows."""
    relations = {}
    for spec in quality.DECLARED:
        texts = {*spec.not_null, *spec.unique, *[c for c, _ in spec.patterns + spec.accepted]}
        numbers = {c for c, _ in spec.at_least}
        fields = [f"{c} string" for c in sorted(texts - numbers)] + [f"{c} double" for c in sorted(numbers)]
        relations[spec.relation] = spark.createDataFrame([], ", ".join(fields))
    return relations


def failures(report):
    return {(r.relation_name, r.test_name, r.column_name): r.failures for r in report.collect() if r.failures}


def test_every_declared_test_is_reported(spark):
    custom = {name: spark.range(n) for name, n in (("a", 0), ("b", 0), ("c", 2))}
    report = quality.quality_report(empty_relations(spark), custom)
    assert report.count() == 68
    assert failures(report) == {("c", "custom", None): 2}


@pytest.mark.parametrize("layer, relation, schema, rows, expected", [
    ("marts", "mart_patient_risk_scores", "beneficiary_id string, risk_tier string, total_hcc_score double",
     [("P1", "low", 0.5), ("P1", "odd", -1.0), (None, None, None), (None, "odd", 0.0)],
     {("not_null", "beneficiary_id"): 2, ("not_null", "risk_tier"): 1, ("unique", "beneficiary_id"): 1,
      ("accepted_values", "risk_tier"): 1, ("between", "total_hcc_score"): 1}),
    ("staging", "stg_icd10_codes", "icd10_code string",
     [("A00",), ("A00",), ("a00",), ("",), (None,)],
     {("not_null", "icd10_code"): 1, ("unique", "icd10_code"): 1, ("matches_regex", "icd10_code"): 2}),
])
def test_failures_are_counted_per_test_of_one_layer(spark, layer, relation, schema, rows, expected):
    relations = empty_relations(spark) | {relation: spark.createDataFrame(rows, schema)}
    report = quality.quality_report(relations, layer=layer)
    assert {r.layer for r in report.select("layer").distinct().collect()} == {layer}
    assert failures(report) == {(relation, *test): count for test, count in expected.items()}
