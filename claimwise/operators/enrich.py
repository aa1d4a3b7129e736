"""Enrichment: from staged claims to the diagnosis fact and its summaries.

The fact has one row per staged claim and filled diagnosis slot. Lookups
(code translation, clinical categories, risk categories) are small reference
tables bounded by the size of the code systems, so they are broadcast after a
row-count check and never shuffle the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.config import DEFAULT, Params
from claimwise.functions.columns import KEY_SEPARATOR, compact_key, is_filled, parse_int, rounded_rate, sorted_list
from claimwise.operators.joins import lookup_join
from claimwise.operators.ranking import WinnerRule, first_rows
from claimwise.operators.staging import CARRIER_SLOTS, CCSR_COLUMNS, HCC_COLUMNS, INPATIENT_SLOTS

GEM_FLAGS = ("approximate", "no_map", "combination", "scenario", "choice_list")

FACT_ID_COLUMNS = ("claim_pk", "beneficiary_id", "claim_id", "claim_type", "claim_from_date",
                   "claim_thru_date", "claim_payment_amount")

CCSR_ATTACHED = tuple(c for c in CCSR_COLUMNS
                      if c not in ("icd10_code", "icd10_description",
                                   "default_assignment_rationale"))
HCC_ATTACHED = tuple(c for c in HCC_COLUMNS if c not in ("icd10_code", "icd10_description"))
TRANSLATION_COLUMNS = ("mapped_icd10_code", "icd9_to_icd10_approximate", "icd9_to_icd10_combination",
                       "icd9_to_icd10_scenario", "icd9_to_icd10_choice_list", "has_icd9_to_icd10_map")
# Columns of the diagnosis fact, in order.
FACT_COLUMNS = (FACT_ID_COLUMNS + ("diagnosis_position", "diagnosis_code", "icd9_code")
                + TRANSLATION_COLUMNS + CCSR_ATTACHED + ("has_ccsr_match",)
                + HCC_ATTACHED + ("has_hcc_match",))


def clean_gem(gem: DataFrame) -> DataFrame:
    """Trimmed, upper-cased codes and integer flags; rows with a blank code are dropped."""
    return (gem.select(F.upper(F.trim(F.col("icd9_code"))).alias("icd9_code"),
                       F.upper(F.trim(F.col("icd10_code"))).alias("icd10_code"),
                       *[parse_int(f).alias(f) for f in GEM_FLAGS])
               .where(is_filled("icd9_code") & is_filled("icd10_code")))


def eligible_gem(gem: DataFrame) -> DataFrame:
    """Cleaned crosswalk rows that are real mappings (``no_map = 0``)."""
    return clean_gem(gem).where(F.col("no_map") == 0)


PREFERENCE = WinnerRule(("icd9_code",), (("approximate", False), ("combination", False),
                                         ("scenario", False), ("choice_list", False),
                                         ("icd10_code", False)))


def preferred_code_map(gem: DataFrame) -> DataFrame:
    """One ICD-10 target per ICD-9 code: exact before approximate, simple before combination."""
    ranked = first_rows(eligible_gem(gem), PREFERENCE, text=False)
    return ranked.select("icd9_code", "icd10_code", *GEM_FLAGS,
                         F.lit(1).alias("mapping_rank"),
                         F.lit(True).alias("is_preferred_mapping"))


def _claim_slots(staged: DataFrame, claim_type: str, slots: tuple[str, ...],
                 payment_type: str) -> DataFrame:
    """Claim ids plus an array of the filled slots as (position, code) pairs.

    Blank slots are dropped inside the array, so the explode that follows
    only produces rows for real diagnoses. Claims without a payment column
    get a NULL payment of ``payment_type``, so stacking keeps its scale.
    """
    payment = (F.col("claim_payment_amount") if "claim_payment_amount" in staged.columns
               else F.lit(None).cast(payment_type))
    pairs = F.array(*[F.struct(F.lit(s).alias("position"), F.col(s).alias("code")) for s in slots])
    filled = F.filter(pairs, lambda p: F.coalesce(F.trim(p["code"]), F.lit("")) != "")
    return staged.select("claim_pk", "beneficiary_id", "claim_id",
                         F.lit(claim_type).alias("claim_type"), "claim_from_date",
                         "claim_thru_date", payment.alias("claim_payment_amount"),
                         filled.alias("_slots"))


DIAGNOSIS_COUNT = "diagnosis_count_in_claim"


def has_own_key() -> Column:
    """Whether no staged claim of another type can have the same ``claim_pk``.

    The keys of physician claims have a part less than the others, so they differ
    unless an id holds the separator of the parts.
    """
    mixed = F.col("beneficiary_id").contains(KEY_SEPARATOR) | F.col("claim_id").contains(KEY_SEPARATOR)
    return (F.col("claim_type") == "carrier") & ~F.coalesce(mixed, F.lit(True))


def _all_slots(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filled slots of hospital claims, and those of physician claims."""
    payment_type = inpatient.schema["claim_payment_amount"].dataType.simpleString()
    hospital = (_claim_slots(inpatient, "inpatient", INPATIENT_SLOTS, payment_type)
                .unionByName(_claim_slots(outpatient, "outpatient", INPATIENT_SLOTS, payment_type)))
    return hospital, _claim_slots(carrier, "carrier", CARRIER_SLOTS, payment_type)


def _slot_rows(claims: DataFrame, *also: str) -> DataFrame:
    code = F.upper(F.trim(F.col("code")))
    return claims.select(*FACT_ID_COLUMNS, *also, F.inline("_slots")).select(
        *FACT_ID_COLUMNS, F.col("position").alias("diagnosis_position"), code.alias("diagnosis_code"),
        F.regexp_replace(code, "[^A-Z0-9]", "").alias("icd9_code"), *also)


def claim_diagnoses(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """One row per staged claim and filled diagnosis slot, with a normalised ICD-9 code.

    Each claim carries only its id columns and the array of filled slots into
    the explode, which runs in the same code-generated stage as the scan:
    there is no shuffle, and blank slots never become rows.
    """
    hospital, physician = _all_slots(inpatient, outpatient, carrier)
    return _slot_rows(hospital.unionByName(physician))


def counted_diagnoses(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """``claim_diagnoses`` plus the number of diagnosis rows that share each claim key.

    The claims are staged: one row per patient and claim id. Slots are counted
    while a claim is still one row, and claims that share their key with no other,
    as nearly all physician claims do, are not shuffled for it.
    """
    hospital, physician = _all_slots(inpatient, outpatient, carrier)
    count = F.sum(F.size("_slots")).over(Window.partitionBy("claim_pk"))
    shared = hospital.unionByName(physician.where(~has_own_key())).withColumn(DIAGNOSIS_COUNT, count)
    own = physician.where(has_own_key()).withColumn(DIAGNOSIS_COUNT, F.size("_slots").cast("long"))
    return _slot_rows(shared.unionByName(own), DIAGNOSIS_COUNT)


def translate_diagnoses(dx: DataFrame, code_map: DataFrame, params: Params = DEFAULT,
                       lookup_rows: int | None = None) -> DataFrame:
    """Attach the preferred ICD-10 code and the crosswalk flags to each diagnosis row."""
    cols = [("icd10_code", "mapped_icd10_code"),
            ("approximate", "icd9_to_icd10_approximate"),
            ("combination", "icd9_to_icd10_combination"),
            ("scenario", "icd9_to_icd10_scenario"),
            ("choice_list", "icd9_to_icd10_choice_list")]
    return lookup_join(dx, code_map, "icd9_code", "icd9_code", cols, "has_icd9_to_icd10_map",
                       params.lookup_broadcast_rows, lookup_rows)


def attach_ccsr(dx: DataFrame, ccsr_map: DataFrame, params: Params = DEFAULT,
               lookup_rows: int | None = None) -> DataFrame:
    """Attach default and first-to-sixth clinical categories by the mapped ICD-10 code."""
    cols = [(c, c) for c in CCSR_ATTACHED]
    return lookup_join(dx, ccsr_map, "mapped_icd10_code", "icd10_code", cols, "has_ccsr_match",
                       params.lookup_broadcast_rows, lookup_rows)


def attach_hcc(dx: DataFrame, hcc_map: DataFrame, params: Params = DEFAULT,
              lookup_rows: int | None = None) -> DataFrame:
    """Attach the seven risk-model categories; the result is the diagnosis fact."""
    cols = [(c, c) for c in HCC_ATTACHED]
    return lookup_join(dx, hcc_map, "mapped_icd10_code", "icd10_code", cols, "has_hcc_match",
                       params.lookup_broadcast_rows, lookup_rows)


ALLOCATION_COLUMNS = ("claim_pk", "claim_id", "beneficiary_id", "claim_type", "claim_from_date",
                      "claim_thru_date", "diagnosis_position", "diagnosis_code",
                      "mapped_icd10_code", "has_ccsr_match", "has_hcc_match", "ccsr_category_1",
                      "cms_hcc_v28", "claim_payment_amount")


def allocate_claim_cost(fact: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Split each claim's payment equally over the diagnosis rows sharing its key.

    ``also`` names further columns of the fact to carry along.

    A fact made from ``counted_diagnoses`` brings the number of rows along, so
    nothing is shuffled. Otherwise a window on ``claim_pk`` counts them, after
    projecting the few columns needed.
    """
    count = (F.col(DIAGNOSIS_COUNT) if DIAGNOSIS_COUNT in fact.columns
             else F.count(F.lit(1)).over(Window.partitionBy("claim_pk")))
    # A filter on the cost may run while claims are still one row each, some of them without diagnoses.
    filled = F.nullif(F.col(DIAGNOSIS_COUNT), F.lit(0))
    return (fact.select(*ALLOCATION_COLUMNS, *also, count.alias(DIAGNOSIS_COUNT))
                .withColumn("allocated_claim_cost",
                            F.round(F.col("claim_payment_amount").cast("decimal(38,6)")
                                    / filled, 6)
                             .cast("decimal(38,6)")))


def beneficiary_conditions(fact: DataFrame) -> DataFrame:
    """Per patient: distinct claims, row and match counts, rates and category lists.

    The lists come from ``collect_set``, bounded by the number of categories,
    and partial aggregation keeps a busy patient from landing in one task.
    """
    grouped = fact.groupBy("beneficiary_id").agg(
        F.count_distinct(compact_key("claim_pk")).alias("total_claims"),
        F.count(F.lit(1)).alias("total_diagnosis_rows"),
        F.count_if(F.col("has_ccsr_match")).alias("matched_ccsr_rows"),
        F.count_if(F.col("has_hcc_match")).alias("matched_hcc_rows"),
        F.collect_set("ccsr_category_1").alias("_ccsr"),
        F.collect_set("cms_hcc_v28").alias("_hcc"),
    )
    return grouped.select(
        "beneficiary_id", "total_claims", "total_diagnosis_rows", "matched_ccsr_rows",
        "matched_hcc_rows",
        rounded_rate("matched_ccsr_rows", "total_diagnosis_rows", 6).alias("ccsr_match_rate"),
        rounded_rate("matched_hcc_rows", "total_diagnosis_rows", 6).alias("hcc_match_rate"),
        sorted_list(F.col("_ccsr")).alias("ccsr_categories"),
        sorted_list(F.col("_hcc")).alias("hcc_categories"),
    )


def coverage_counts(fact: DataFrame) -> DataFrame:
    """Per claim type: diagnosis rows, and how many of them reach each lookup."""
    return fact.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.count_if(F.col("has_icd9_to_icd10_map")).alias("mapped_to_icd10_rows"),
        F.count_if(F.col("has_ccsr_match")).alias("ccsr_matched_rows"),
        F.count_if(F.col("has_hcc_match")).alias("hcc_matched_rows"),
    )


def coverage_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        "claim_type", "diagnosis_rows", "mapped_to_icd10_rows", "ccsr_matched_rows",
        "hcc_matched_rows",
        rounded_rate("mapped_to_icd10_rows", "diagnosis_rows", 6).alias("icd9_to_icd10_map_rate"),
        rounded_rate("ccsr_matched_rows", "diagnosis_rows", 6).alias("ccsr_match_rate"),
        rounded_rate("hcc_matched_rows", "diagnosis_rows", 6).alias("hcc_match_rate"),
    ).orderBy("claim_type")


def mapping_coverage(fact: DataFrame) -> DataFrame:
    """Per claim type: diagnosis rows and the share reaching each lookup."""
    return coverage_rates(coverage_counts(fact))


def hcc_rows(fact: DataFrame) -> DataFrame:
    """Rows that carry a risk category: matched, with a non-blank V28 value."""
    return fact.where(F.col("has_hcc_match") & is_filled("cms_hcc_v28"))
