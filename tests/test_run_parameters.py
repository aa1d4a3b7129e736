"""Run parameters reach the jobs: ages, tier bounds and the high-cost percentile.

The claims are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest

from claimwise import jobs
from claimwise.config import Params
from tests.raw_builders import write_raw_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("parameters"))
    claim = dict(DESYNPUF_ID="P1", SEGMENT="1", CLM_FROM_DT="20080101", CLM_THRU_DT="20080102")
    write_raw_tables(spark, path, {
        "beneficiary_summary": [dict(DESYNPUF_ID="P1", BENE_BIRTH_DT="19300101", BENE_SEX_IDENT_CD="1")],
        "claims_outpatient": [dict(claim, CLM_ID="C1", CLM_PMT_AMT="10", ICD9_DGNS_CD_1="4019"),
                              dict(claim, CLM_ID="C2", CLM_PMT_AMT="30", ICD9_DGNS_CD_1="2500")],
        "gem_map": [dict(icd9_code="4019", icd10_code="I10", approximate="0", no_map="0",
                         combination="0", scenario="0", choice_list="0")],
        "hcc_crosswalk": [{"DIAGNOSIS_CODE": "I10", "CMS_HCC_MODEL_CATEGORY_V28": "38"}],
    })
    return path


def test_age_is_measured_at_the_given_date(spark, folder):
    young = jobs.patient_risk_scores(spark, folder, Params(as_of=datetime.date(2000, 1, 1))).first()
    old = jobs.patient_risk_scores(spark, folder, Params(as_of=datetime.date(2020, 1, 1))).first()
    assert (young.age_years, old.age_years) == (70, 90)
    assert round(old.total_hcc_score - young.total_hcc_score, 6) == 0.2


def test_tier_bounds(spark, folder):
    at = datetime.date(2000, 1, 1)  # one category of weight 1 and no add-ons
    assert jobs.patient_risk_scores(spark, folder, Params(as_of=at)).first().risk_tier == "medium"
    strict = Params(as_of=at, risk_tier_low=0.1, risk_tier_medium=0.2, risk_tier_high=0.9)
    assert jobs.patient_risk_scores(spark, folder, strict).first().risk_tier == "very_high"


@pytest.mark.parametrize("percentile, high", [(0.0, {"I10", "2500"}), (1.0, {"2500"})])
def test_high_cost_percentile(spark, folder, percentile, high):
    rows = jobs.high_cost_conditions(spark, folder, Params(high_cost_percentile=percentile)).collect()
    assert {r.diagnosis_code for r in rows if r.is_high_cost} == high
