"""Marts: risk scores, cohorts, cost rankings, category summary and leakage flags.

Scores are summed as decimals so tiers and averages are exact; they are
returned as doubles. Every aggregation keyed by patient is preceded by a
partial aggregation, so a patient holding a large share of all claims is
reduced on the map side before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.config import DEFAULT, Params
from claimwise.functions.columns import compact_key, hash_key, sorted_list
from claimwise.operators.enrich import has_own_key, hcc_rows
from claimwise.operators.joins import bounded_broadcast, spread_left_join
from claimwise.plans.storage import stored_copy

SCORE = "decimal(38,10)"
MONEY = "decimal(38,6)"


def _as_of(params: Params) -> Column:
    return F.lit(params.as_of) if params.as_of is not None else F.current_date()


def _dec(value: float) -> Column:
    return F.lit(Decimal(str(value))).cast(SCORE)


def risk_tier(score: Column, params: Params) -> Column:
    return (F.when(score < _dec(params.risk_tier_low), "low")
             .when(score < _dec(params.risk_tier_medium), "medium")
             .when(score < _dec(params.risk_tier_high), "high")
             .otherwise("very_high"))


def demographic_adjustment(age: Column, sex: Column) -> Column:
    age_part = F.when(age >= 85, _dec(0.20)).when(age >= 75, _dec(0.10)).otherwise(_dec(0.0))
    sex_part = F.when(sex == "2", _dec(0.05)).otherwise(_dec(0.0))
    return (age_part + sex_part).cast(SCORE)


def patient_hcc_profile(fact: DataFrame, weights: DataFrame, params: Params = DEFAULT,
                        weight_rows: int | None = None) -> DataFrame:
    """Per patient: distinct HCC count, summed weights and the three most frequent HCCs.

    Rows are first counted per (patient, HCC), which partial aggregation
    reduces before the shuffle; a patient then has at most one row per
    category, so the per-patient list is bounded by the category count.
    ``weights`` has ``hcc_category`` and ``hcc_coefficient``; a NULL or
    missing weight counts as 1.0.
    """
    return hcc_profile(hcc_frequency(fact), weights, params, weight_rows)


def hcc_frequency(fact: DataFrame) -> DataFrame:
    """Diagnosis rows per patient and risk category."""
    return (hcc_rows(fact).groupBy("beneficiary_id", F.col("cms_hcc_v28").alias("hcc"))
                          .agg(F.count(F.lit(1)).alias("rows")))


def hcc_profile(freq: DataFrame, weights: DataFrame, params: Params = DEFAULT,
                weight_rows: int | None = None) -> DataFrame:
    """The profile of ``patient_hcc_profile`` from rows counted before."""
    w = weights.select(F.col("hcc_category").alias("hcc"),
                       F.col("hcc_coefficient").cast(SCORE).alias("weight"))
    scored = freq.join(bounded_broadcast(w, params.lookup_broadcast_rows, weight_rows), "hcc", "left")
    weight = F.coalesce(F.col("weight"), _dec(1.0))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("neg_rows"),
                                                  F.col("hcc").alias("hcc"))))
    return scored.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("unique_hcc_count"),
        F.sum(weight).cast(SCORE).alias("hcc_score"),
        F.array_join(F.transform(F.slice(ranked, 1, 3), lambda s: s["hcc"]), ", ").alias("top_hccs"),
    )


def patient_risk_scores(fact: DataFrame, beneficiaries: DataFrame, coefficients: DataFrame,
                        params: Params = DEFAULT, weight_rows: int | None = None) -> DataFrame:
    """One row per staged beneficiary: HCC weights plus age and sex add-ons, tier and top HCCs.

    Claims of patients without a beneficiary row are ignored. ``weight_rows``
    is a known upper bound on the rows of ``coefficients``.
    """
    return profile_scores(patient_hcc_profile(fact, coefficients, params, weight_rows), beneficiaries, params)


def patient_totals(fact: DataFrame, beneficiaries: DataFrame, coefficients: DataFrame,
                   params: Params = DEFAULT, weight_rows: int | None = None) -> DataFrame:
    """The exact decimal ``total`` score of each staged beneficiary, for setting tiers."""
    profile = patient_hcc_profile(fact, coefficients, params, weight_rows)
    return profile_scores(profile, beneficiaries, params, keep_decimal=True).select(
        "beneficiary_id", F.col("_total_exact").alias("total"))


def profile_scores(profile: DataFrame, beneficiaries: DataFrame, params: Params,
                   keep_decimal: bool = False) -> DataFrame:
    """Scores of all given beneficiaries; one without a profile has no risk categories."""
    demo = beneficiaries.select(
        "beneficiary_id", "sex_code", "race_code", "birth_date",
        (F.year(_as_of(params)) - F.year("birth_date")).cast("int").alias("age_years"))
    joined = demo.join(profile, "beneficiary_id", "left")
    component = F.coalesce(F.col("hcc_score"), _dec(0.0))
    adjustment = demographic_adjustment(F.col("age_years"), F.col("sex_code"))
    total = (component + adjustment).cast(SCORE)
    out = joined.select(
        "beneficiary_id", "sex_code", "race_code", "birth_date", "age_years",
        F.coalesce(F.col("unique_hcc_count"), F.lit(0)).cast("long").alias("unique_hcc_count"),
        component.cast("double").alias("hcc_component_score"),
        adjustment.cast("double").alias("demographic_adjustment"),
        total.cast("double").alias("total_hcc_score"),
        risk_tier(total, params).alias("risk_tier"),
        F.coalesce(F.col("top_hccs"), F.lit("")).alias("top_hccs"),
        *([total.alias("_total_exact")] if keep_decimal else []),
    )
    return out


def weighted_risk_scores(fact: DataFrame, beneficiaries: DataFrame, weights: DataFrame,
                         params: Params = DEFAULT) -> DataFrame:
    """Scores as ``patient_risk_scores`` with supplied per-category weights."""
    return patient_risk_scores(fact, beneficiaries, weights, params)


def age_band(age: Column) -> Column:
    return (F.when(age < 18, "00-17").when(age < 35, "18-34").when(age < 50, "35-49")
             .when(age < 65, "50-64").when(age < 75, "65-74").when(age < 85, "75-84")
             .otherwise("85+"))


def risk_tier_cohorts(scores: DataFrame) -> DataFrame:
    """Counts and score summaries per (tier, sex, race, age band); a NULL age is '85+'."""
    banded = scores.select("risk_tier", "sex_code", "race_code",
                           age_band(F.col("age_years")).alias("age_band"),
                           F.col("total_hcc_score"))
    grouped = banded.groupBy("risk_tier", "sex_code", "race_code", "age_band").agg(
        F.count(F.lit(1)).alias("beneficiary_count"),
        F.sum(F.col("total_hcc_score").cast(SCORE)).alias("_sum"),
        F.min("total_hcc_score").alias("min_total_hcc_score"),
        F.max("total_hcc_score").alias("max_total_hcc_score"),
    )
    return grouped.select(
        hash_key("risk_tier", "sex_code", "race_code", "age_band").alias("cohort_id"),
        "risk_tier", "sex_code", "race_code", "age_band", "beneficiary_count",
        (F.col("_sum").cast("double") / F.col("beneficiary_count")).alias("avg_total_hcc_score"),
        "min_total_hcc_score", "max_total_hcc_score",
    )


def condition_key(costs: DataFrame) -> Column:
    """Mapped ICD-10 code, or the claim's own code when unmapped."""
    return F.coalesce(F.col("mapped_icd10_code"), F.col("diagnosis_code"))


def cost_per_code(costs: DataFrame) -> DataFrame:
    """Rows, distinct patients and claims, and allocated cost per condition code."""
    return costs.groupBy(condition_key(costs).alias("diagnosis_code")).agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.count_distinct(compact_key("claim_pk")).alias("claims"),
        F.sum(F.coalesce(F.col("allocated_claim_cost"), F.lit(0).cast(MONEY)))
         .cast(MONEY).alias("total_allocated_cost"),
    )


RANGE = "_range"


def in_ranges(rows: DataFrame, column: str, label: str) -> DataFrame:
    """Store ``rows`` cut into rising ranges of ``column``, each numbered in ``RANGE``.

    Equal values share a range. A place among all rows is then the place within
    the range plus what the other ranges hold, so no task sees every row.
    """
    ranged = rows.repartitionByRange(F.col(column).asc_nulls_last())
    return stored_copy(ranged.withColumn(RANGE, F.spark_partition_id()), label)


def _before(count: str, order: Column) -> Column:
    """Sum of ``count`` over the ranges that come earlier in ``order``; there are few ranges."""
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(earlier), F.lit(0))


def continuous_percentile(ranged: DataFrame, column: str, p: float) -> DataFrame:
    """One row holding the exact linearly interpolated percentile ``p`` of ``column``.

    With the values sorted ascending as v0..v(n-1) and h = p(n-1), the result
    is v[floor h] + (h - floor h)(v[ceil h] - v[floor h]), computed in
    decimals. ``ranged`` comes from ``in_ranges`` on the same column.
    """
    pct = F.lit(Decimal(str(p))).cast("decimal(10,8)")
    sizes = ranged.groupBy(RANGE).agg(F.count(F.lit(1)).alias("rows")).select(
        RANGE, _before("rows", F.col(RANGE)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("n"))
    within = Window.partitionBy(RANGE).orderBy(F.col(column).asc_nulls_last())
    ranked = (ranged.select(RANGE, F.col(column).alias("v"), (F.row_number().over(within) - 1).alias("place"))
                    .join(F.broadcast(sizes), RANGE)
                    .select("v", (F.col("start") + F.col("place")).alias("i"), "n"))
    h = (pct * (F.col("n") - 1)).cast("decimal(38,8)")
    picked = ranked.where((F.col("i") == F.floor(h)) | (F.col("i") == F.ceil(h)))
    agg = picked.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                     F.first(h - F.floor(h)).alias("frac"))
    return agg.select((F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo")))
                      .cast("decimal(38,14)").alias("cutoff"))


def high_cost_conditions(costs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Cost per code, the percentile cutoff over codes, a high-cost flag and a dense rank."""
    return ranked_codes(cost_per_code(costs), params)


def ranked_codes(per_code: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The mart of ``high_cost_conditions`` from the totals per code, which are stored once.

    Unmapped codes are free text from claims, so their number has no bound and
    the ranking is spread over ranges of cost.
    """
    ranged = in_ranges(per_code, "total_allocated_cost", "cost-per-code")
    cutoff = continuous_percentile(ranged, "total_allocated_cost", params.high_cost_percentile)
    above = ranged.groupBy(RANGE).agg(F.count_distinct("total_allocated_cost").alias("costs")).select(
        RANGE, _before("costs", F.col(RANGE).desc()).alias("_above"))
    within = Window.partitionBy(RANGE).orderBy(F.col("total_allocated_cost").desc())
    rank = F.col("_above") + F.dense_rank().over(within)
    return ranged.join(F.broadcast(above), RANGE).crossJoin(F.broadcast(cutoff)).select(
        "diagnosis_code", "diagnosis_rows", "beneficiaries", "claims", "total_allocated_cost",
        (F.col("total_allocated_cost").cast("double") / F.col("diagnosis_rows"))
         .alias("avg_allocated_cost"),
        F.col("cutoff").cast("double").alias("high_cost_cutoff"),
        (F.col("total_allocated_cost") >= F.col("cutoff")).alias("is_high_cost"),
        rank.cast("long").alias("cost_rank"),
    )


def category_key() -> Column:
    return F.coalesce(F.col("ccsr_category_1"), F.lit("UNMAPPED"))


def diagnosis_category_summary(costs: DataFrame) -> DataFrame:
    """Volume, allocated cost and match counts per first clinical category."""
    grouped = costs.groupBy(category_key().alias("ccsr_category")).agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.count_distinct(compact_key("claim_pk")).alias("claims"),
        F.sum(F.coalesce(F.col("allocated_claim_cost"), F.lit(0).cast(MONEY)))
         .cast(MONEY).alias("total_allocated_cost"),
        F.count_if(F.col("has_ccsr_match")).alias("ccsr_mapped_rows"),
        F.count_if(F.col("has_hcc_match")).alias("hcc_mapped_rows"),
    )
    return grouped.select(
        "ccsr_category", "diagnosis_rows", "beneficiaries", "claims", "total_allocated_cost",
        (F.col("total_allocated_cost").cast("double") / F.col("diagnosis_rows"))
         .alias("avg_allocated_cost"),
        "ccsr_mapped_rows", "hcc_mapped_rows",
    )


def revenue_leakage_flags(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per claim: the patient's HCCs that the claim lacks, a flag and a reason.

    Claim rows are aggregated first (one row per claim and type). The claim's
    HCC set is merged over types sharing a key with a window on ``claim_pk``,
    which leaves out claims that share it with none.
    The patient's history is a bounded set per patient, attached with a join
    that spreads the claims of very busy patients over several tasks.
    """
    hcc = F.when(F.col("has_hcc_match") & (F.coalesce(F.col("cms_hcc_v28"), F.lit("")) != ""),
                 F.col("cms_hcc_v28"))
    claims = stored_copy(fact.groupBy("claim_pk", "claim_type").agg(
        F.min("claim_id").alias("claim_id"),
        F.min("beneficiary_id").alias("beneficiary_id"),
        F.min("claim_from_date").alias("claim_from_date"),
        F.max("claim_thru_date").alias("claim_thru_date"),
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.count_if(F.col("has_icd9_to_icd10_map")).alias("mapped_rows"),
        F.count_if(F.col("has_hcc_match")).alias("hcc_matched_rows"),
        F.collect_set(hcc).alias("_type_hccs"),
    ), "claim-hccs")
    # The patient history, the list of busy patients and the result all read
    # the stored claim-level rows, so the fact is built once.
    history = (claims.select("beneficiary_id", F.explode("_type_hccs").alias("hcc"))
                     .groupBy("beneficiary_id").agg(F.collect_set("hcc").alias("_history")))
    claim_set = F.array_distinct(F.flatten(F.collect_list("_type_hccs")
                                            .over(Window.partitionBy("claim_pk"))))
    own = has_own_key()
    claims = claims.where(~own).withColumn("_claim_hccs", claim_set).unionByName(
        claims.where(own).withColumn("_claim_hccs", F.col("_type_hccs"))).drop("_type_hccs")
    joined = spread_left_join(claims, history, "beneficiary_id", "claim_pk",
                              params.hot_key_rows, params.salt_buckets)
    missing = F.array_except(F.coalesce(F.col("_history"), F.array().cast("array<string>")),
                             F.col("_claim_hccs"))
    with_missing = joined.withColumn("_missing", F.array_sort(missing))
    count = F.size("_missing").cast("long")
    reason = (F.when(F.col("mapped_rows") == 0, "no_icd10_mapping")
               .when(F.col("hcc_matched_rows") > 0, "hcc_captured")
               .when(count > 0, "missing_hcc_vs_history")
               .otherwise("review_needed"))
    return with_missing.select(
        "claim_pk", "claim_id", "beneficiary_id", "claim_type", "claim_from_date",
        "claim_thru_date", "diagnosis_rows", "mapped_rows", "hcc_matched_rows",
        count.alias("missing_hcc_count"),
        sorted_list(F.col("_missing")).alias("missing_hcc_categories"),
        (reason == "missing_hcc_vs_history").alias("is_potential_revenue_leakage"),
        reason.alias("leakage_reason"),
    )


def cost_by_risk_tier(scores: DataFrame, costs: DataFrame) -> DataFrame:
    """Beneficiaries, diagnosis rows and allocated cost per risk tier.

    Allocation rows are reduced to one row per patient before joining the
    scores, so the join is one-to-one and not skewed.
    """
    per_patient = costs.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("allocated_claim_cost"), F.lit(0).cast(MONEY))).alias("cost"))
    joined = scores.select("beneficiary_id", "risk_tier").join(per_patient, "beneficiary_id", "left")
    grouped = joined.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("beneficiaries"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("diagnosis_rows"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("total_allocated_cost"),
    )
    return grouped.select(
        "risk_tier", "beneficiaries", "diagnosis_rows", "total_allocated_cost",
        (F.col("total_allocated_cost").cast("double") / F.col("beneficiaries"))
         .alias("avg_cost_per_beneficiary"))
