"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every job reads the raw Parquet tables in ``folder`` (one file per table,
named as in ``claimwise.sources.tables.RAW_TABLES``), runs the matching
operators and returns a DataFrame. ``params`` sets the date ages are measured
at, the tier bounds, the high-cost percentile and more for one run. Jobs whose output is a mart also store it
as a table in the ``marts`` namespace of the session's warehouse, replacing
the previous one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from claimwise.config import DEFAULT, Params
from claimwise.operators import (analyses, approx, backtest, coefficients, histories, lines, marts, payments,
                                 quality, reports)
from claimwise.plans import warehouse
from claimwise.plans.model import ClaimsModel
from claimwise.plans.storage import replace_table, stored_copy
from claimwise.sources import readers
from claimwise.sources.tables import read_tables


def model(spark: SparkSession, folder: str, params: Params = DEFAULT) -> ClaimsModel:
    return ClaimsModel(read_tables(spark, folder), params)


# Staging
def stage_beneficiaries(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).beneficiaries


def stage_inpatient_claims(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).inpatient


def stage_outpatient_claims(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).outpatient


def stage_carrier_claims(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).carrier


def stage_icd10_codes(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).icd10_codes


def stage_ccsr_map(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).ccsr_map


def stage_hcc_map(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).hcc_map


def hcc_coefficients(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).coefficients


def read_fixed_width_codes(spark: SparkSession, folder: str) -> DataFrame:
    return readers.parse_code_lines(read_tables(spark, folder).icd10_code_lines)


# Intermediate
def preferred_code_map(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).code_map


def claim_diagnoses(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).diagnoses


def translate_diagnoses(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).translated


def attach_ccsr(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).with_ccsr


def attach_hcc(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).fact


def allocate_claim_cost(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).costs


def beneficiary_conditions(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).conditions


def mapping_coverage(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return model(spark, folder, params).coverage


# Marts, each stored as a table
def patient_risk_scores(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return replace_table(model(spark, folder, params).scores, "marts", "mart_patient_risk_scores")


def risk_tier_cohorts(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return replace_table(model(spark, folder, params).cohorts, "marts", "mart_risk_tier_cohorts")


def high_cost_conditions(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return replace_table(model(spark, folder, params).high_cost, "marts", "mart_high_cost_conditions")


def diagnosis_category_summary(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return replace_table(model(spark, folder, params).category_summary, "marts",
                         "mart_diagnosis_category_summary")


def revenue_leakage_flags(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return replace_table(model(spark, folder, params).leakage, "marts", "mart_revenue_leakage_flags")


def weighted_risk_scores(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return m.weighted_scores(m.raw.hcc_weights)


def cost_by_risk_tier(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return marts.cost_by_risk_tier(m.scores, m.costs)


# Reports
def top_risk_beneficiaries(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.top_risk_beneficiaries(model(spark, folder, params).scores)


def risk_tier_distribution(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.risk_tier_distribution(model(spark, folder, params).scores)


def top_cost_diagnoses(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.top_cost_diagnoses(model(spark, folder, params).high_cost)


def top_spend_categories(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.top_spend_categories(model(spark, folder, params).category_summary)


def leakage_candidates(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.leakage_candidates(model(spark, folder, params).leakage)


def coverage_report(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.coverage_report(model(spark, folder, params).coverage)


def top_risk_cohorts(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.top_risk_cohorts(model(spark, folder, params).cohorts)


def leakage_rate_by_claim_type(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.leakage_rate_by_claim_type(model(spark, folder, params).leakage)


def unmapped_icd9_codes(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return reports.unmapped_icd9_codes(model(spark, folder, params).translated)


def orphan_claim_detail(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return reports.orphan_claim_detail(m.inpatient, m.outpatient, m.carrier, m.beneficiaries)


def duplicate_claim_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_tables(spark, folder)
    return reports.duplicate_claim_report(raw.claims_inpatient, raw.claims_outpatient,
                                          raw.claims_carrier)


def claim_id_collisions(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return reports.claim_id_collisions(m.inpatient, m.outpatient, m.carrier)


def gem_ambiguity_report(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return reports.gem_ambiguity_report(m.raw.gem_map, m.code_map)


def hcc_conflict_report(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return reports.hcc_conflict_report(m.raw.hcc_crosswalk, m.hcc_map)


# Data tests, shown on the instances the model layers declare
def check_not_null(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return quality.check_not_null(model(spark, folder, params).beneficiaries, "birth_date",
                                  show=("beneficiary_id",))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(read_tables(spark, folder).claims_carrier, "CLM_ID")


def check_accepted_values(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return quality.check_accepted_values(model(spark, folder, params).scores, "risk_tier",
                                         ("low", "medium", "high"))


def check_matches_regex(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_matches_regex(read_tables(spark, folder).hcc_crosswalk,
                                       "DIAGNOSIS_CODE", quality.ICD10_PATTERN)


def check_between(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return quality.check_between(model(spark, folder, params).costs, "allocated_claim_cost", lo=0,
                                 show=("claim_pk", "claim_type", "diagnosis_position"))


def check_cost_reconciliation(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return quality.check_cost_reconciliation(m.inpatient, m.outpatient, m.costs)


def check_orphan_beneficiaries(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return quality.check_orphan_beneficiaries(m.fact, m.beneficiaries)


def check_claim_count(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return quality.check_claim_count(m.inpatient, m.outpatient, m.carrier, m.diagnoses)


def check_allocation_sums(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return quality.check_allocation_sums(model(spark, folder, params).costs)


def quality_report(spark: SparkSession, folder: str, params: Params = DEFAULT,
                   layer: str | None = None) -> DataFrame:
    """Failure counts of every declared data test, or of one layer's, over relations stored once.

    Layers are ``seeds``, ``staging``, ``intermediate``, ``marts`` and ``tests``
    (those that compare several relations).
    """
    m = model(spark, folder, params)
    if layer in (None, "intermediate", "marts", "tests"):
        m.store(warehouse.run_folder(spark))
    if layer in (None, "marts"):
        m.store_marts()
    return m.quality_report(layer)


# Approximate summaries
def approx_code_patient_counts(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return approx.approx_code_patient_counts(model(spark, folder, params).costs)


def approx_high_cost_cutoff(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return approx.approx_high_cost_cutoff(model(spark, folder, params).costs)


def approx_category_patients(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return approx.approx_category_patients(model(spark, folder, params).costs)


# Risk weights learned from paid amounts
def fit_hcc_coefficients(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return coefficients.fit_hcc_coefficients(m.fact, m.beneficiaries, m.inpatient, m.outpatient)


def hcc_weight_backtest(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    m.store(warehouse.run_folder(spark))
    return backtest.hcc_weight_backtest(m.fact, m.inpatient, m.outpatient, m.scores)


# Patients, providers and risk models
def chronic_condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.chronic_condition_prevalence(read_tables(spark, folder).beneficiary_years)


def condition_comorbidity(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return analyses.condition_comorbidity(model(spark, folder, params).with_ccsr)


def hcc_model_transition(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return analyses.hcc_model_transition(model(spark, folder, params).counted_fact)


def hcc_recapture_gaps(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return analyses.hcc_recapture_gaps(model(spark, folder, params).fact)


def inpatient_readmissions(spark: SparkSession, folder: str, params: Params = DEFAULT,
                           window_days: int = 30) -> DataFrame:
    return analyses.inpatient_readmissions(model(spark, folder, params).inpatient, window_days)


def provider_cost_profile(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    m.store_staging(warehouse.run_folder(spark))
    return analyses.provider_cost_profile(m.inpatient, m.outpatient, m.carrier, m.counted_fact, params)


def parameter_impact(spark: SparkSession, folder: str, params: Params = DEFAULT,
                     other: Params | None = None) -> DataFrame:
    """Patients and codes that change class under ``other``; by default, under stricter bounds."""
    other = other or replace(params, risk_tier_low=2.0, risk_tier_medium=3.0, risk_tier_high=5.0,
                             high_cost_percentile=0.95)
    m = model(spark, folder, params)
    return analyses.parameter_impact(m.counted_fact, m.beneficiaries, m.coefficients, params, other,
                                     m.lookup_bounds["hcc"])


# Lines of physician claims
def procedure_cost(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Also stores the lines without a claim as ``audit.carrier_lines_without_claim``."""
    m = model(spark, folder, params)
    carrier = stored_copy(m.carrier, "carrier-claims")
    further = stored_copy(lines.current_lines(m.raw.carrier_lines), "further-lines")
    replace_table(lines.lines_without_claim(further, carrier), "audit", "carrier_lines_without_claim")
    return lines.procedure_cost(lines.claim_lines(carrier, further), m.code_map, m.ccsr_map, params, m.lookup_bounds)


def care_during_stay(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    carrier = stored_copy(m.carrier, "carrier-claims")
    every_line = lines.claim_lines(carrier, lines.current_lines(m.raw.carrier_lines))
    return lines.care_during_stay(m.inpatient, carrier, every_line)


# Patients over time
def care_episodes(spark: SparkSession, folder: str, params: Params = DEFAULT, gap_days: int = 7) -> DataFrame:
    m = model(spark, folder, params)
    return histories.care_episodes(m.inpatient, m.outpatient, m.carrier, gap_days)


def beneficiary_history(spark: SparkSession, folder: str) -> DataFrame:
    return histories.beneficiary_history(read_tables(spark, folder).beneficiary_years)


def readmission_curve(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    m = model(spark, folder, params)
    return histories.readmission_curve(m.inpatient, analyses.inpatient_readmissions(m.inpatient), m.with_ccsr)


def diagnosis_order(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return histories.diagnosis_order(model(spark, folder, params).with_ccsr)


# Payments
def payment_outliers(spark: SparkSession, folder: str, params: Params = DEFAULT, spreads: float = 5.0) -> DataFrame:
    return payments.payment_outliers(stored_copy(model(spark, folder, params).inpatient, "stays"), spreads, params)


def cost_cube(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return payments.cost_cube(model(spark, folder, params).costs)


# Whole-warehouse runs
def build_layer(spark: SparkSession, folder: str, params: Params = DEFAULT,
                layer: str = "marts") -> DataFrame:
    return warehouse.build_layer(model(spark, folder, params), layer)


def build_warehouse(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return warehouse.build_warehouse(read_tables(spark, folder), params)


def publish_layers(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return warehouse.publish_layers(model(spark, folder, params))
