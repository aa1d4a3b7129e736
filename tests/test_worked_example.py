"""A hand-worked example: three patients, six claims, every quirk of the rules in view.

All codes, patients and amounts are made up for the test.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from claimwise.config import Params
from claimwise.operators import quality
from claimwise.plans.model import ClaimsModel
from tests.raw_builders import write_raw_tables

AS_OF = Params(as_of=datetime.date(2010, 6, 30))


def gem(icd9, icd10, approximate="0", no_map="0"):
    return dict(icd9_code=icd9, icd10_code=icd10, approximate=approximate, no_map=no_map,
                combination="0", scenario="0", choice_list="0")


def quoted(value):
    return f"'{value}'"


def ccsr(code, category):
    q = quoted
    return {"ICD_10_CM_CODE": q(code), "ICD_10_CM_CODE_DESCRIPTION": q(f"Condition {code}"),
            "DEFAULT_CCSR_CATEGORY_IP": q(category), "DEFAULT_CCSR_CATEGORY_OP": q(category),
            "CCSR_CATEGORY_1": q(category), "CCSR_CATEGORY_2": "' '"}


def hcc(code, v28):
    return {"DIAGNOSIS_CODE": code, "DESCRIPTION": f"Condition {code}",
            "CMS_HCC_MODEL_CATEGORY_V28": v28, "CMS_HCC_MODEL_CATEGORY_V24": "1"}


TABLES = {
    "beneficiary_summary": [
        dict(DESYNPUF_ID="P1", BENE_BIRTH_DT="19251231", BENE_SEX_IDENT_CD="2", BENE_RACE_CD="1"),
        dict(DESYNPUF_ID="P2", BENE_BIRTH_DT="19350615", BENE_SEX_IDENT_CD="1", BENE_RACE_CD="2"),
        dict(DESYNPUF_ID="P3", BENE_BIRTH_DT="", BENE_SEX_IDENT_CD="2", BENE_RACE_CD="1"),
    ],
    "claims_inpatient": [
        dict(DESYNPUF_ID="P1", CLM_ID="K1", SEGMENT="1", CLM_FROM_DT="20080101",
             CLM_THRU_DT="20080105", CLM_PMT_AMT="900.40", ADMTNG_ICD9_DGNS_CD="4280",
             ICD9_DGNS_CD_1="4280", ICD9_DGNS_CD_2="250.00"),
        dict(DESYNPUF_ID="P2", CLM_ID="K6", SEGMENT="1", CLM_FROM_DT="20080201",
             CLM_THRU_DT="20080202", CLM_PMT_AMT="40.00"),
    ],
    "claims_outpatient": [
        dict(DESYNPUF_ID="P1", CLM_ID="K2", SEGMENT="1", CLM_FROM_DT="20080110",
             CLM_THRU_DT="20080110", CLM_PMT_AMT="99.50", ICD9_DGNS_CD_1="4019"),
        dict(DESYNPUF_ID="P2", CLM_ID="K4", SEGMENT="1", CLM_FROM_DT="20080225",
             CLM_THRU_DT="20080301", CLM_PMT_AMT="500.00", ICD9_DGNS_CD_1="25000"),
        dict(DESYNPUF_ID="P2", CLM_ID="K4", SEGMENT="2", CLM_FROM_DT="20080225",
             CLM_THRU_DT="20080320", CLM_PMT_AMT="60.00", ICD9_DGNS_CD_1="4019"),
    ],
    "claims_carrier": [
        dict(DESYNPUF_ID="P1", CLM_ID="K3", CLM_FROM_DT="20080115", CLM_THRU_DT="20080115",
             ICD9_DGNS_CD_1="42731"),
        dict(DESYNPUF_ID="P3", CLM_ID="K5", CLM_FROM_DT="20080120", CLM_THRU_DT="20080120",
             ICD9_DGNS_CD_1=" e888.9 "),
    ],
    "gem_map": [gem("25000", "E119"), gem("25000", "E139", approximate="1"), gem("4280", "I509"),
                gem("4019", "I10"), gem("42731", "I4891"), gem("E8889", "NoDx", "1", "1")],
    "ccsr_mappings": [ccsr("E119", "END002"), ccsr("I509", "CIR019"), ccsr("I10", "CIR007")],
    "hcc_crosswalk": [hcc("E119", "38"), hcc("I509", "226"), hcc("I4891", "")],
    "icd10_code_lines": [{"line": "E119    Condition E119"}, {"line": "I509    Condition I509"}],
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    raw = write_raw_tables(spark, str(tmp_path_factory.mktemp("worked")), TABLES)
    return ClaimsModel(raw, AS_OF)


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_diagnosis_rows(model):
    rows = model.diagnoses.collect()
    assert len(rows) == 7
    k4 = [r for r in rows if r.claim_id == "K4"]
    assert [r.icd9_code for r in k4] == ["4019"]
    assert not [r for r in rows if r.claim_id == "K6"]
    k5 = [r for r in rows if r.claim_id == "K5"][0]
    assert (k5.diagnosis_code, k5.icd9_code) == ("E888.9", "E8889")


def test_allocation(model):
    rows = model.costs.collect()
    k1 = [r.allocated_claim_cost for r in rows if r.claim_id == "K1"]
    assert k1 == [Decimal("300.000000")] * 3
    assert [r.allocated_claim_cost for r in rows if r.claim_id == "K2"] == [Decimal("100.000000")]
    assert [r.allocated_claim_cost for r in rows if r.claim_id == "K4"] == [Decimal("60.000000")]
    assert all(r.allocated_claim_cost is None for r in rows if r.claim_type == "carrier")


def test_beneficiary_conditions(model):
    rows = by(model.conditions.collect(), "beneficiary_id")
    p1 = rows["P1"]
    assert (p1.total_claims, p1.total_diagnosis_rows) == (3, 5)
    assert (p1.ccsr_match_rate, p1.hcc_match_rate) == (0.8, 0.8)
    assert p1.ccsr_categories == "CIR007, CIR019, END002"
    assert p1.hcc_categories == ", 226, 38"
    p3 = rows["P3"]
    assert (p3.total_claims, p3.total_diagnosis_rows, p3.ccsr_categories, p3.hcc_categories) == \
        (1, 1, "", "")


def test_coverage(model):
    rows = {r.claim_type: (r.diagnosis_rows, r.mapped_to_icd10_rows, r.ccsr_matched_rows,
                           r.hcc_matched_rows) for r in model.coverage.collect()}
    assert rows == {"carrier": (2, 1, 0, 1), "inpatient": (3, 3, 3, 3), "outpatient": (2, 2, 2, 0)}


def test_risk_scores(model):
    rows = by(model.scores.collect(), "beneficiary_id")
    p1, p2, p3 = rows["P1"], rows["P2"], rows["P3"]
    assert (p1.age_years, p1.total_hcc_score, p1.risk_tier, p1.top_hccs) == (85, 2.25, "high", "226, 38")
    assert (p2.age_years, p2.total_hcc_score, p2.risk_tier) == (75, 0.10, "low")
    assert (p3.age_years, p3.total_hcc_score, p3.risk_tier) == (None, 0.05, "low")


def test_cohorts(model):
    rows = model.cohorts.collect()
    assert len(rows) == 3
    bands = sorted(r.age_band for r in rows)
    assert bands == ["75-84", "85+", "85+"]


def test_high_cost_conditions(model):
    rows = by(model.high_cost.collect(), "diagnosis_code")
    totals = {k: (float(r.total_allocated_cost), r.cost_rank) for k, r in rows.items()}
    assert totals == {"I509": (600.0, 1), "E119": (300.0, 2), "I10": (160.0, 3),
                      "I4891": (0.0, 4), "E888.9": (0.0, 4)}
    assert {r.high_cost_cutoff for r in rows.values()} == {480.0}
    assert [k for k, r in rows.items() if r.is_high_cost] == ["I509"]


def test_category_summary(model):
    rows = {r.ccsr_category: (float(r.total_allocated_cost), r.diagnosis_rows)
            for r in model.category_summary.collect()}
    assert rows == {"CIR019": (600.0, 2), "END002": (300.0, 1), "CIR007": (160.0, 2),
                    "UNMAPPED": (0.0, 2)}


def test_leakage_flags(model):
    rows = by(model.leakage.collect(), "claim_id")
    assert (rows["K1"].leakage_reason, rows["K1"].missing_hcc_categories) == ("hcc_captured", "")
    assert (rows["K2"].leakage_reason, rows["K2"].missing_hcc_categories,
            rows["K2"].is_potential_revenue_leakage) == ("missing_hcc_vs_history", "226, 38", True)
    assert (rows["K3"].leakage_reason, rows["K3"].missing_hcc_count) == ("hcc_captured", 2)
    assert rows["K4"].leakage_reason == "review_needed"
    assert rows["K5"].leakage_reason == "no_icd10_mapping"
    assert sum(r.is_potential_revenue_leakage for r in rows.values()) == 1


def test_checks_pass(model):
    recon = quality.check_cost_reconciliation(model.inpatient, model.outpatient, model.costs)
    assert recon.count() == 0
    assert quality.check_orphan_beneficiaries(model.fact, model.beneficiaries).count() == 0
    assert quality.check_claim_count(model.inpatient, model.outpatient, model.carrier,
                                     model.diagnoses).count() == 0


def test_reconciliation_fails_at_a_tighter_tolerance(model):
    rows = quality.check_cost_reconciliation(model.inpatient, model.outpatient, model.costs,
                                             tolerance=0.01).collect()
    assert len(rows) == 1
    assert (rows[0].raw_paid_amount, rows[0].int_allocated_amount) == (Decimal("1100"),
                                                                       Decimal("1060.000000"))


def test_cents_can_be_kept(spark, model):
    cents = ClaimsModel(model.raw, Params(as_of=AS_OF.as_of, payment_scale=2))
    k1 = [r.allocated_claim_cost for r in cents.costs.collect() if r.claim_id == "K1"]
    assert k1 == [Decimal("300.133333")] * 3
    pay = {r.claim_id: r.claim_payment_amount for r in cents.inpatient.collect()}
    assert pay["K1"] == Decimal("900.40")
