"""Each data test shown passing and failing on small made-up relations."""

from __future__ import annotations

from decimal import Decimal

from claimwise.operators import quality
from claimwise.plans.model import ClaimsModel
from tests.raw_builders import write_raw_tables


def test_not_null(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("c", "")], "id string, v string")
    assert [r.id for r in quality.check_not_null(df, "v", show=("id",)).collect()] == ["b"]
    assert quality.check_not_null(df, "id").count() == 0


def test_unique(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [("a", 2)]
    assert quality.check_unique(df.where("v = 'b'"), "v").count() == 0


def test_accepted_values(spark):
    df = spark.createDataFrame([("low",), ("High",), ("high",), (None,)], "v string")
    assert [tuple(r) for r in quality.check_accepted_values(df, "v", ["low", "high"]).collect()] == \
        [("High", 1)]
    assert quality.check_accepted_values(df, "v", ["low", "high", "High"]).count() == 0


def test_matches_regex(spark):
    df = spark.createDataFrame([("A10",), ("a10",), ("A10\n",), (None,)], "v string")
    out = [r.v for r in quality.check_matches_regex(df, "v", quality.ICD10_PATTERN).collect()]
    assert out == ["a10", "A10\n"]


def test_between(spark):
    df = spark.createDataFrame([(Decimal("-1"),), (Decimal("0"),), (Decimal("5"),), (None,)],
                               "v decimal(38,6)")
    assert quality.check_between(df, "v", lo=0).count() == 1
    assert quality.check_between(df, "v", lo=0, strict=True).count() == 2
    assert quality.check_between(df, "v", lo=-1, hi=5).count() == 0


def test_orphans_and_claim_count(spark):
    fact = spark.createDataFrame([("P1", "k1"), ("P9", "k2"), ("P9", "k3")],
                                 "beneficiary_id string, claim_pk string")
    bens = spark.createDataFrame([("P1",)], "beneficiary_id string")
    assert [r.beneficiary_id for r in quality.check_orphan_beneficiaries(fact, bens).collect()] == ["P9"]
    staged = spark.createDataFrame([("k1",), ("k2",)], "claim_pk string")
    empty = staged.where("false")
    rows = quality.check_claim_count(staged, empty, empty, fact).collect()
    assert [tuple(r) for r in rows] == [(3, 2)]
    assert quality.check_claim_count(staged, staged, fact.select("claim_pk"), fact).count() == 0


def test_allocation_sums(spark):
    rows = [("k1", "inpatient", Decimal("10"), Decimal("3.333333")),
            ("k1", "inpatient", Decimal("10"), Decimal("3.333333")),
            ("k1", "inpatient", Decimal("10"), Decimal("3.333333")),
            ("k2", "inpatient", Decimal("10"), Decimal("4.000000"))]
    df = spark.createDataFrame(rows, "claim_pk string, claim_type string, "
                                     "claim_payment_amount decimal(38,0), allocated_claim_cost decimal(38,6)")
    assert [r.claim_pk for r in quality.check_allocation_sums(df).collect()] == ["k2"]


def test_allocated_costs_are_checked_beside_claims_without_diagnoses(spark, tmp_path):
    claim = {"DESYNPUF_ID": "P1", "SEGMENT": "1", "CLM_FROM_DT": "20090101", "CLM_THRU_DT": "20090102"}
    raw = write_raw_tables(spark, tmp_path, {"claims_inpatient": [
        claim | {"CLM_ID": "1", "CLM_PMT_AMT": "50"},
        claim | {"CLM_ID": "2", "CLM_PMT_AMT": "-30", "ICD9_DGNS_CD_1": "4019", "ICD9_DGNS_CD_2": "25000"}]})
    below = quality.check_between(ClaimsModel(raw).costs, "allocated_claim_cost", lo=0)
    assert [r.allocated_claim_cost for r in below.collect()] == [Decimal("-15")] * 2
