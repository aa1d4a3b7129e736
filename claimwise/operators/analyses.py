"""Analyses of patients, providers and risk models.

Patient-keyed steps first reduce their input to what one patient can have at
most (days, categories, years), so a patient with very many claims never
fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.config import DEFAULT, Params
from claimwise.functions.columns import blank
from claimwise.operators.enrich import allocate_claim_cost
from claimwise.operators.joins import bounded_broadcast
from claimwise.operators.marts import (MONEY, condition_key, continuous_percentile, cost_per_code, in_ranges,
                                       high_cost_conditions, patient_totals, risk_tier)
from claimwise.plans.storage import stored_copy

# Yes/no columns of the yearly beneficiary extracts; '1' means yes.
CHRONIC_CONDITIONS = ("SP_ALZHDMTA", "SP_CHF", "SP_CHRNKIDN", "SP_CNCR", "SP_COPD", "SP_DEPRESSN",
                      "SP_DIABETES", "SP_ISCHMCHT", "SP_OSTEOPRS", "SP_RA_OA", "SP_STRKETIA")


def _cost_sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def chronic_condition_prevalence(years: DataFrame) -> DataFrame:
    """Per year, state, county and chronic condition: patients, those flagged, and their share.

    A patient is flagged when any of their rows in that year and area says so;
    repeated rows change nothing. A NULL area code counts as ''.
    """
    area = ("summary_year", "state_code", "county_code")
    patients = years.groupBy(
        F.col("SUMMARY_YEAR").alias("summary_year"), blank("SP_STATE_CODE").alias("state_code"),
        blank("BENE_COUNTY_CD").alias("county_code"), "DESYNPUF_ID",
    ).agg(*[F.max(F.when(F.col(c) == "1", 1).otherwise(0)).alias(c) for c in CHRONIC_CONDITIONS])
    areas = patients.groupBy(*area).agg(F.count("DESYNPUF_ID").alias("beneficiaries"),
                                        *[F.sum(c).alias(c) for c in CHRONIC_CONDITIONS])
    flags = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("flagged"))
                      for c in CHRONIC_CONDITIONS])
    return (areas.select(*area, "beneficiaries", F.inline(flags))
                 .select(*area, "condition", "beneficiaries", "flagged",
                         (F.col("flagged") / F.col("beneficiaries")).alias("prevalence")))


def condition_comorbidity(diagnoses: DataFrame) -> DataFrame:
    """Pairs of clinical categories that share patients, and their lift over chance.

    ``lift`` is the number of patients with both over the number expected if
    the two were independent among patients with any category. The pairs are
    made from each patient's set of categories, which the category system bounds.
    """
    sets = stored_copy(
        diagnoses.where(F.trim("ccsr_category_1") != "").groupBy("beneficiary_id")
                 .agg(F.array_sort(F.collect_set("ccsr_category_1")).alias("categories")),
        "patient-categories")
    single = (sets.select(F.explode("categories").alias("category"))
                  .groupBy("category").agg(F.count(F.lit(1)).alias("patients")))
    # Each category with the later ones of the same patient.
    pairs = (sets.select("categories", F.posexplode("categories").alias("at", "category_a"))
                 .select("category_a", F.explode(F.expr("slice(categories, at + 2, size(categories))"))
                                        .alias("category_b"))
                 .groupBy("category_a", "category_b")
                 .agg(F.count(F.lit(1)).alias("beneficiaries_both")))
    a = single.select(F.col("category").alias("category_a"), F.col("patients").alias("beneficiaries_a"))
    b = single.select(F.col("category").alias("category_b"), F.col("patients").alias("beneficiaries_b"))
    lift = (F.col("beneficiaries_both").cast("double") * F.lit(sets.count())
            / (F.col("beneficiaries_a").cast("double") * F.col("beneficiaries_b")))
    return (pairs.join(a, "category_a").join(b, "category_b")
                 .select("category_a", "category_b", "beneficiaries_both", "beneficiaries_a",
                         "beneficiaries_b", lift.alias("lift")))


def hcc_model_transition(fact: DataFrame) -> DataFrame:
    """Codes, rows, patients and cost per pair of V24 and V28 risk category.

    A blank category means that the model gives the diagnosis none.
    """
    costs = allocate_claim_cost(fact, ("cms_hcc_v24",)).where("has_hcc_match")
    return costs.groupBy(blank("cms_hcc_v24").alias("v24_category"),
                         blank("cms_hcc_v28").alias("v28_category")).agg(
        F.count_distinct("mapped_icd10_code").alias("diagnosis_codes"),
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        _cost_sum("allocated_claim_cost").alias("total_allocated_cost"))


def hcc_recapture_gaps(fact: DataFrame) -> DataFrame:
    """Risk categories a patient had in one year and lacks in the next, in which they have diagnoses."""
    yearly = stored_copy(
        fact.where(F.col("claim_from_date").isNotNull())
            .groupBy("beneficiary_id", F.year("claim_from_date").alias("year"),
                     F.when(blank("cms_hcc_v28") != "", F.col("cms_hcc_v28")).alias("hcc_category"))
            .agg(F.max("claim_from_date").alias("last_coded_date"),
                 F.count_distinct(F.when(blank("cms_hcc_v28") != "", F.col("claim_pk"))).alias("coded_claims")),
        "yearly-hccs")
    coded = yearly.where(F.col("hcc_category").isNotNull())
    before = coded.withColumn("gap_year", F.col("year") + 1).drop("year")
    active = yearly.select("beneficiary_id", F.col("year").alias("gap_year")).distinct()
    kept = coded.select("beneficiary_id", F.col("year").alias("gap_year"), "hcc_category")
    return (before.join(active, ["beneficiary_id", "gap_year"], "left_semi")
                  .join(kept, ["beneficiary_id", "gap_year", "hcc_category"], "left_anti")
                  .select("beneficiary_id", "gap_year", "hcc_category", "last_coded_date", "coded_claims"))


def inpatient_readmissions(inpatient: DataFrame, window_days: int = 30) -> DataFrame:
    """Every stay with the patient's next admission on or after its last day.

    The search runs over a patient's distinct days, not stays: walking back
    from the latest day, each day knows the nearest admission day at or after
    it. Stays then look up their last day. Where the nearest admission is only
    the stay itself, the admission day after it counts.
    """
    stays = stored_copy(inpatient.select("beneficiary_id", "claim_id", "claim_from_date",
                                         "claim_thru_date"), "stays")
    latest_first = Window.partitionBy("beneficiary_id").orderBy(F.col("day").desc())
    admissions = (stays.where(F.col("claim_from_date").isNotNull())
                       .groupBy("beneficiary_id", F.col("claim_from_date").alias("day"))
                       .agg(F.count(F.lit(1)).alias("stays"))
                       .withColumn("later_day", F.lag("day").over(latest_first)))
    days = (stays.select("beneficiary_id", F.col("claim_thru_date").alias("claim_thru_date"))
                 .where(F.col("claim_thru_date").isNotNull()).distinct())
    admission = F.struct("day", "stays", "later_day")
    nearest = (admissions.select("beneficiary_id", "day", admission.alias("admission"),
                                 F.lit(False).alias("is_last_day"))
               .unionByName(days.select("beneficiary_id", F.col("claim_thru_date").alias("day"),
                                        F.lit(True).alias("is_last_day")), allowMissingColumns=True)
               .withColumn("nearest", F.min("admission").over(latest_first))
               .where("is_last_day")
               .select("beneficiary_id", F.col("day").alias("claim_thru_date"), "nearest"))
    only_itself = (F.col("nearest.day") == F.col("claim_from_date")) & (F.col("nearest.stays") == 1)
    following = F.when(only_itself, F.col("nearest.later_day")).otherwise(F.col("nearest.day"))
    gap = F.date_diff("next_admission_date", "claim_thru_date")
    return (stays.join(nearest, ["beneficiary_id", "claim_thru_date"], "left")
                 .withColumn("next_admission_date", following)
                 .select("beneficiary_id", "claim_id", "claim_thru_date", "next_admission_date",
                         gap.alias("days_to_next"),
                         F.coalesce(gap <= window_days, F.lit(False)).alias("is_readmitted")))


def provider_cost_profile(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame,
                          fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims, patients, allocated cost and share of high-cost diagnoses per provider.

    Diagnosis rows are reduced to one row per claim before they meet the
    claims, so a large provider's rows are summed where they are read.
    """
    costs = stored_copy(allocate_claim_cost(fact).select(
        "claim_pk", "claim_type", "beneficiary_id", "mapped_icd10_code", "diagnosis_code",
        "allocated_claim_cost"), "claim-costs")
    high_cost = (high_cost_conditions(costs, params).where("is_high_cost")
                 .select(F.col("diagnosis_code").alias("code"), F.lit(1).alias("high_cost")))
    per_claim = (costs.withColumn("code", condition_key(costs))
                      .join(bounded_broadcast(high_cost, params.lookup_broadcast_rows), "code", "left")
                      .groupBy("claim_pk", "claim_type")
                      .agg(F.count(F.lit(1)).alias("rows"), _cost_sum("allocated_claim_cost").alias("cost"),
                           F.count("high_cost").alias("high_cost_rows")))

    def claims(staged: DataFrame, claim_type: str, kind: str, provider: str) -> DataFrame:
        return staged.select("claim_pk", F.lit(claim_type).alias("claim_type"), "beneficiary_id",
                             F.lit(kind).alias("provider_kind"), blank(provider).alias("provider_id"))

    stacked = (claims(inpatient, "inpatient", "institution", "PRVDR_NUM")
               .unionByName(claims(outpatient, "outpatient", "institution", "PRVDR_NUM"))
               .unionByName(claims(carrier, "carrier", "physician", "PRF_PHYSN_NPI_1")))
    grouped = (stacked.join(per_claim, ["claim_pk", "claim_type"], "left")
                      .groupBy("provider_kind", "provider_id")
                      .agg(F.count(F.lit(1)).alias("claims"),
                           F.count_distinct("beneficiary_id").alias("beneficiaries"),
                           F.coalesce(F.sum("rows"), F.lit(0)).alias("diagnosis_rows"),
                           _cost_sum("cost").alias("total_allocated_cost"),
                           F.coalesce(F.sum("high_cost_rows"), F.lit(0)).alias("high_cost_rows")))
    return grouped.withColumn("high_cost_share",
                              F.try_divide(F.col("high_cost_rows").cast("double"), F.col("diagnosis_rows")))


def parameter_impact(fact: DataFrame, beneficiaries: DataFrame, coefficients: DataFrame,
                     base: Params, other: Params, weight_rows: int | None = None) -> DataFrame:
    """How many patients change risk tier, and codes their high-cost flag, from ``base`` to ``other``.

    The two sets may differ in tier bounds and percentile. Neither changes a
    score or a cost, so both are computed once and classified twice.
    """
    rows = stored_copy(allocate_claim_cost(fact), "diagnosis-rows")
    totals = patient_totals(rows, beneficiaries, coefficients, base, weight_rows)
    tiers = totals.select(F.lit("risk_tier").alias("subject"),
                          risk_tier(F.col("total"), base).alias("base_value"),
                          risk_tier(F.col("total"), other).alias("other_value"))
    per_code = in_ranges(cost_per_code(rows), "total_allocated_cost", "cost-per-code")
    flags = per_code.select("total_allocated_cost")
    for name, params in (("base_value", base), ("other_value", other)):
        cutoff = continuous_percentile(per_code, "total_allocated_cost", params.high_cost_percentile)
        flags = (flags.crossJoin(F.broadcast(cutoff))
                      .withColumn(name, (F.col("total_allocated_cost") >= F.col("cutoff")).cast("string"))
                      .drop("cutoff"))
    codes = flags.select(F.lit("is_high_cost").alias("subject"), "base_value", "other_value")
    return (tiers.unionByName(codes).groupBy("subject", "base_value", "other_value")
                 .agg(F.count(F.lit(1)).alias("items")))
