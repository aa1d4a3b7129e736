"""Every job against its DuckDB statement, on the dirty copy of the tables.

The ``odd`` tables hold NULL cells, repeated rows, restated claims and
repeated keys, so ties, blanks and duplicates are all exercised.
"""

from __future__ import annotations

import pytest

from claimwise import jobs
from claimwise.operators import analyses_reference as analyses
from claimwise.operators import duckdb_reference as ref
from tests.compare import compare, duckdb_over

PAIRS = {
    "stage_beneficiaries": ref.STAGE_BENEFICIARIES_SQL,
    "stage_inpatient_claims": ref.STAGE_INPATIENT_CLAIMS_SQL,
    "stage_outpatient_claims": ref.STAGE_OUTPATIENT_CLAIMS_SQL,
    "stage_carrier_claims": ref.STAGE_CARRIER_CLAIMS_SQL,
    "stage_icd10_codes": ref.STAGE_ICD10_CODES_SQL,
    "stage_ccsr_map": ref.STAGE_CCSR_MAP_SQL,
    "stage_hcc_map": ref.STAGE_HCC_MAP_SQL,
    "hcc_coefficients": ref.HCC_COEFFICIENTS_SQL,
    "read_fixed_width_codes": ref.FIXED_WIDTH_CODES_SQL,
    "preferred_code_map": ref.PREFERRED_CODE_MAP_SQL,
    "claim_diagnoses": ref.CLAIM_DIAGNOSES_SQL,
    "translate_diagnoses": ref.TRANSLATED_DIAGNOSES_SQL,
    "attach_ccsr": ref.DIAGNOSES_WITH_CCSR_SQL,
    "attach_hcc": ref.DIAGNOSIS_FACT_SQL,
    "allocate_claim_cost": ref.ALLOCATED_CLAIM_COST_SQL,
    "beneficiary_conditions": ref.BENEFICIARY_CONDITIONS_SQL,
    "mapping_coverage": ref.MAPPING_COVERAGE_SQL,
    "patient_risk_scores": ref.PATIENT_RISK_SCORES_SQL,
    "weighted_risk_scores": ref.WEIGHTED_RISK_SCORES_SQL,
    "risk_tier_cohorts": ref.RISK_TIER_COHORTS_SQL,
    "high_cost_conditions": ref.HIGH_COST_CONDITIONS_SQL,
    "diagnosis_category_summary": ref.DIAGNOSIS_CATEGORY_SUMMARY_SQL,
    "revenue_leakage_flags": ref.REVENUE_LEAKAGE_FLAGS_SQL,
    "cost_by_risk_tier": ref.COST_BY_RISK_TIER_SQL,
    "top_risk_beneficiaries": ref.TOP_RISK_BENEFICIARIES_SQL,
    "risk_tier_distribution": ref.RISK_TIER_DISTRIBUTION_SQL,
    "top_cost_diagnoses": ref.TOP_COST_DIAGNOSES_SQL,
    "top_spend_categories": ref.TOP_SPEND_CATEGORIES_SQL,
    "leakage_candidates": ref.LEAKAGE_CANDIDATES_SQL,
    "coverage_report": ref.COVERAGE_REPORT_SQL,
    "top_risk_cohorts": ref.TOP_RISK_COHORTS_SQL,
    "leakage_rate_by_claim_type": ref.LEAKAGE_RATE_BY_CLAIM_TYPE_SQL,
    "unmapped_icd9_codes": ref.UNMAPPED_ICD9_CODES_SQL,
    "orphan_claim_detail": ref.ORPHAN_CLAIM_DETAIL_SQL,
    "duplicate_claim_report": ref.DUPLICATE_CLAIM_REPORT_SQL,
    "claim_id_collisions": ref.CLAIM_ID_COLLISIONS_SQL,
    "gem_ambiguity_report": ref.GEM_AMBIGUITY_REPORT_SQL,
    "hcc_conflict_report": ref.HCC_CONFLICT_REPORT_SQL,
    "check_not_null": ref.CHECK_NOT_NULL_SQL,
    "check_unique": ref.CHECK_UNIQUE_SQL,
    "check_accepted_values": ref.CHECK_ACCEPTED_VALUES_SQL,
    "check_matches_regex": ref.CHECK_MATCHES_REGEX_SQL,
    "check_between": ref.CHECK_BETWEEN_SQL,
    "check_cost_reconciliation": ref.CHECK_COST_RECONCILIATION_SQL,
    "check_orphan_beneficiaries": ref.CHECK_ORPHAN_BENEFICIARIES_SQL,
    "check_claim_count": ref.CHECK_CLAIM_COUNT_SQL,
    "check_allocation_sums": ref.CHECK_ALLOCATION_SUMS_SQL,
    "build_warehouse": ref.WAREHOUSE_MART_COUNTS_SQL,
    "publish_layers": ref.PUBLISHED_LAYERS_SQL,
    "chronic_condition_prevalence": analyses.CHRONIC_CONDITION_PREVALENCE_SQL,
    "condition_comorbidity": analyses.CONDITION_COMORBIDITY_SQL,
    "hcc_model_transition": analyses.HCC_MODEL_TRANSITION_SQL,
    "hcc_recapture_gaps": analyses.HCC_RECAPTURE_GAPS_SQL,
    "inpatient_readmissions": analyses.INPATIENT_READMISSIONS_SQL,
    "provider_cost_profile": analyses.PROVIDER_COST_PROFILE_SQL,
    "parameter_impact": analyses.PARAMETER_IMPACT_SQL,
}


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, odd, name):
    folder, con = odd
    assert compare(getattr(jobs, name)(spark, folder), con, PAIRS[name]) == []
