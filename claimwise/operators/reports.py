"""Reports over the marts, plus work lists that explain the data.

Top-n reports sort by the measure and then by the key, so the rows returned
at a tie are stable; Spark plans ``orderBy().limit()`` as a distributed
top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import all_text, blank, rounded_rate, sorted_list
from claimwise.operators.enrich import eligible_gem
from claimwise.operators.ranking import WinnerRule
from claimwise.operators.staging import ICD10_CODE_PATTERN, claim_rule


def top_risk_beneficiaries(scores: DataFrame, n: int = 25) -> DataFrame:
    return (scores.orderBy(F.col("total_hcc_score").desc(), F.col("beneficiary_id"))
                  .limit(n)
                  .select("beneficiary_id", "total_hcc_score", "risk_tier", "top_hccs"))


def risk_tier_distribution(scores: DataFrame) -> DataFrame:
    return (scores.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("beneficiaries"))
                  .orderBy(F.col("beneficiaries").desc(), F.col("risk_tier")))


def top_cost_diagnoses(conditions: DataFrame, n: int = 50) -> DataFrame:
    return (conditions.where(F.col("is_high_cost"))
                      .orderBy(F.col("total_allocated_cost").desc(), F.col("diagnosis_code"))
                      .limit(n)
                      .select("diagnosis_code", "total_allocated_cost", "beneficiaries",
                              "cost_rank"))


def top_spend_categories(summary: DataFrame, n: int = 25) -> DataFrame:
    return (summary.orderBy(F.col("total_allocated_cost").desc(), F.col("ccsr_category"))
                   .limit(n)
                   .select("ccsr_category", "total_allocated_cost", "beneficiaries", "claims"))


def leakage_candidates(flags: DataFrame, n: int = 50) -> DataFrame:
    return (flags.where(F.col("is_potential_revenue_leakage"))
                 .orderBy("claim_pk", "claim_type")
                 .limit(n)
                 .select("claim_id", "beneficiary_id", "leakage_reason", "missing_hcc_count",
                         "missing_hcc_categories"))


def coverage_report(coverage: DataFrame) -> DataFrame:
    return coverage.orderBy("claim_type")


def top_risk_cohorts(cohorts: DataFrame, n: int = 50) -> DataFrame:
    return (cohorts.orderBy(F.col("avg_total_hcc_score").desc(), F.col("cohort_id"))
                   .limit(n)
                   .select("risk_tier", "age_band", "sex_code", "race_code",
                           "beneficiary_count", "avg_total_hcc_score"))


def leakage_rate_by_claim_type(flags: DataFrame) -> DataFrame:
    grouped = flags.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(F.col("is_potential_revenue_leakage")).alias("leakage_claims"))
    return (grouped.select("claim_type", "claim_count", "leakage_claims",
                           rounded_rate("leakage_claims", "claim_count", 4).alias("leakage_rate"))
                   .orderBy(F.col("leakage_rate").desc(), F.col("claim_type")))


def unmapped_icd9_codes(translated: DataFrame) -> DataFrame:
    """Claim ICD-9 codes with no ICD-10 translation, with rows, claims, patients and payment.

    Rows are first reduced to one per (code, claim); the payment of a claim
    is then counted once per code.
    """
    per_claim = (translated.where(~F.col("has_icd9_to_icd10_map"))
                           .groupBy("icd9_code", "claim_pk", "claim_type")
                           .agg(F.count(F.lit(1)).alias("rows"),
                                F.min("beneficiary_id").alias("beneficiary_id"),
                                F.max("claim_payment_amount").alias("payment")))
    return per_claim.groupBy("icd9_code").agg(
        F.sum("rows").cast("long").alias("diagnosis_rows"),
        F.count_distinct("claim_pk").alias("claims"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.sum(F.coalesce(F.col("payment"), F.lit(0).cast("decimal(38,0)")))
         .cast("decimal(38,0)").alias("total_payment"),
    )


def _claim_level(staged: DataFrame, claim_type: str, payment_type: str) -> DataFrame:
    payment = (F.col("claim_payment_amount") if "claim_payment_amount" in staged.columns
               else F.lit(None).cast(payment_type))
    return staged.select(F.lit(claim_type).alias("claim_type"), "claim_pk", "beneficiary_id",
                         "claim_id", payment.alias("claim_payment_amount"))


def stacked_claims(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    payment_type = inpatient.schema["claim_payment_amount"].dataType.simpleString()
    return (_claim_level(inpatient, "inpatient", payment_type)
            .unionByName(_claim_level(outpatient, "outpatient", payment_type))
            .unionByName(_claim_level(carrier, "carrier", payment_type)))


def orphan_claim_detail(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame,
                        beneficiaries: DataFrame) -> DataFrame:
    """Staged claims and payment per claim type that belong to unknown patients.

    Claims are reduced to one row per (type, patient) before the patient
    lookup, so a busy patient contributes one row per type to the join.
    """
    per_patient = stacked_claims(inpatient, outpatient, carrier).groupBy(
        "claim_type", "beneficiary_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.coalesce(F.col("claim_payment_amount"), F.lit(0).cast("decimal(38,0)")))
         .alias("payment"))
    known = beneficiaries.select("beneficiary_id", F.lit(True).alias("_known")).distinct()
    flagged = per_patient.join(known, "beneficiary_id", "left")
    orphan = F.col("_known").isNull()
    totals = flagged.groupBy("claim_type").agg(
        F.sum("claims").cast("long").alias("staged_claims"),
        F.sum(F.when(orphan, F.col("claims")).otherwise(0)).cast("long").alias("orphan_claims"),
        F.count_if(orphan).alias("orphan_patients"),
        F.sum(F.when(orphan, F.col("payment"))).alias("orphan_payment"))
    types = flagged.sparkSession.createDataFrame(
        [("inpatient",), ("outpatient",), ("carrier",)], "claim_type string")
    return types.join(totals, "claim_type", "left").select(
        "claim_type",
        F.coalesce(F.col("staged_claims"), F.lit(0)).cast("long").alias("staged_claims"),
        F.coalesce(F.col("orphan_claims"), F.lit(0)).cast("long").alias("orphan_claims"),
        F.coalesce(F.col("orphan_patients"), F.lit(0)).cast("long").alias("orphan_patients"),
        F.coalesce(F.col("orphan_payment"), F.lit(0)).cast("decimal(38,0)").alias("orphan_payment"))


def duplicate_claim_keys(raw: DataFrame, claim_type: str) -> DataFrame:
    """Raw (patient, claim id) keys on several rows, with the row staging keeps."""
    cols = raw.columns
    segmented = "SEGMENT" in cols
    clean = raw.select(*all_text(cols))
    rule: WinnerRule = claim_rule(cols, segmented)
    key = ["DESYNPUF_ID", "CLM_ID"]
    repeated = clean.groupBy(*key).count().where(F.col("count") >= 2).select(*key)
    grouped = clean.join(repeated, key, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_rows"),
        F.max(rule.winner_struct(["SEGMENT", "CLM_THRU_DT"] if segmented else ["CLM_THRU_DT"]))
         .alias("_kept"))
    return grouped.select(
        F.lit(claim_type).alias("claim_type"),
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("CLM_ID").alias("claim_id"),
        "raw_rows", "distinct_rows",
        (F.col("_kept.row.SEGMENT") if segmented else F.lit(None).cast("string"))
         .alias("kept_segment"),
        F.col("_kept.row.CLM_THRU_DT").alias("kept_thru_date"))


def duplicate_claim_report(raw_inpatient: DataFrame, raw_outpatient: DataFrame,
                           raw_carrier: DataFrame) -> DataFrame:
    return (duplicate_claim_keys(raw_inpatient, "inpatient")
            .unionByName(duplicate_claim_keys(raw_outpatient, "outpatient"))
            .unionByName(duplicate_claim_keys(raw_carrier, "carrier")))


def claim_id_collisions(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Claim keys held by staged claims of more than one type."""
    grouped = stacked_claims(inpatient, outpatient, carrier).groupBy("claim_pk").agg(
        F.min("beneficiary_id").alias("beneficiary_id"),
        F.min("claim_id").alias("claim_id"),
        F.collect_set("claim_type").alias("_types"))
    return grouped.where(F.size("_types") > 1).select(
        "claim_pk", "beneficiary_id", "claim_id",
        sorted_list(F.col("_types")).alias("claim_types"),
        F.size("_types").cast("long").alias("type_count"))


def gem_ambiguity_report(gem: DataFrame, code_map: DataFrame) -> DataFrame:
    """ICD-9 codes with several eligible targets: the one chosen and those dropped."""
    targets = eligible_gem(gem).groupBy("icd9_code").agg(
        F.collect_set("icd10_code").alias("_targets"))
    chosen = code_map.select("icd9_code", F.col("icd10_code").alias("chosen_icd10_code"))
    return (targets.where(F.size("_targets") >= 2).join(chosen, "icd9_code", "left")
                   .select("icd9_code", F.size("_targets").cast("long").alias("candidate_count"),
                           "chosen_icd10_code",
                           sorted_list(F.array_remove("_targets", F.col("chosen_icd10_code")))
                           .alias("rejected_icd10_codes")))


def hcc_conflict_report(raw_hcc: DataFrame, hcc_map: DataFrame) -> DataFrame:
    """Well-formed codes with several crosswalk rows, their V28 values and the one kept."""
    clean = raw_hcc.select(blank("DIAGNOSIS_CODE").alias("icd10_code"),
                           blank("CMS_HCC_MODEL_CATEGORY_V28").alias("v28"))
    grouped = (clean.where(F.col("icd10_code").rlike(ICD10_CODE_PATTERN))
                    .groupBy("icd10_code")
                    .agg(F.count(F.lit(1)).alias("crosswalk_rows"),
                         F.collect_set("v28").alias("_values")))
    kept = hcc_map.select("icd10_code", F.col("cms_hcc_v28").alias("kept_v28"))
    return (grouped.where(F.col("crosswalk_rows") >= 2).join(kept, "icd10_code", "left")
                   .select("icd10_code", "crosswalk_rows",
                           sorted_list(F.col("_values")).alias("v28_values"), "kept_v28",
                           (F.size("_values") > 1).alias("has_conflict")))

