"""Staging: clean each raw table into one row per business key.

Raw cells are text and a NULL cell means ''. Every staging function keeps the
winning row of each key under a total order (see ``ranking``), derives typed
columns and passes the raw columns through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import all_text, blank, hash_key, parse_amount, parse_yyyymmdd
from claimwise.operators.ranking import WinnerRule, first_rows, rule_with_rest
from claimwise.sources.readers import parse_code_lines, strip_outer_quotes

BENEFICIARY_REQUIRED = ("DESYNPUF_ID", "BENE_BIRTH_DT", "BENE_DEATH_DT", "BENE_SEX_IDENT_CD",
                        "BENE_RACE_CD", "BENE_ESRD_IND")
CLAIM_REQUIRED = ("DESYNPUF_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT")
INPATIENT_SLOTS = ("ADMTNG_ICD9_DGNS_CD",) + tuple(f"ICD9_DGNS_CD_{i}" for i in range(1, 11))
CARRIER_SLOTS = tuple(f"ICD9_DGNS_CD_{i}" for i in range(1, 9))

CCSR_SOURCE_COLUMNS = (
    ("ICD_10_CM_CODE", "icd10_code"),
    ("ICD_10_CM_CODE_DESCRIPTION", "icd10_description"),
    ("DEFAULT_CCSR_CATEGORY_IP", "default_ccsr_category_ip"),
    ("DEFAULT_CCSR_CATEGORY_DESCRIPTION_IP", "default_ccsr_description_ip"),
    ("DEFAULT_CCSR_CATEGORY_OP", "default_ccsr_category_op"),
    ("DEFAULT_CCSR_CATEGORY_DESCRIPTION_OP", "default_ccsr_description_op"),
) + tuple(
    pair
    for n in range(1, 7)
    for pair in ((f"CCSR_CATEGORY_{n}", f"ccsr_category_{n}"),
                 (f"CCSR_CATEGORY_{n}_DESCRIPTION", f"ccsr_category_{n}_description"))
) + (("RATIONALE_FOR_DEFAULT_ASSIGNMENT", "default_assignment_rationale"),)

HCC_SOURCE_COLUMNS = (
    ("DIAGNOSIS_CODE", "icd10_code"),
    ("DESCRIPTION", "icd10_description"),
    ("CMS_HCC_ESRD_MODEL_CATEGORY_V21", "cms_hcc_esrd_v21"),
    ("CMS_HCC_ESRD_MODEL_CATEGORY_V24", "cms_hcc_esrd_v24"),
    ("CMS_HCC_MODEL_CATEGORY_V22", "cms_hcc_v22"),
    ("CMS_HCC_MODEL_CATEGORY_V24", "cms_hcc_v24"),
    ("CMS_HCC_MODEL_CATEGORY_V28", "cms_hcc_v28"),
    ("RXHCC_MODEL_CATEGORY_V05", "rxhcc_v05"),
    ("RXHCC_MODEL_CATEGORY_V08", "rxhcc_v08"),
)

# Shape of an ICD-10 code in the crosswalk: 3-8 capitals, digits or dots.
ICD10_CODE_PATTERN = r"\A[A-Z0-9.]{3,8}\z"

CCSR_COLUMNS = tuple(new for _, new in CCSR_SOURCE_COLUMNS)
HCC_COLUMNS = tuple(new for _, new in HCC_SOURCE_COLUMNS)


def require_columns(df: DataFrame, required: Sequence[str], derived: Sequence[str] = ()) -> None:
    """Fail early on a missing column or on a raw name that clashes with a derived one."""
    present = {c.upper() for c in df.columns}
    missing = [c for c in required if c.upper() not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    clashes = [c for c in derived if c.upper() in present]
    if clashes:
        raise ValueError(f"raw columns clash with derived names: {clashes}")


def beneficiary_rule(columns: Sequence[str]) -> WinnerRule:
    return rule_with_rest(("DESYNPUF_ID",), (("BENE_DEATH_DT", True), ("BENE_BIRTH_DT", True)),
                          columns)


def claim_rule(columns: Sequence[str], with_segment: bool) -> WinnerRule:
    leading = [("CLM_THRU_DT", True), ("CLM_FROM_DT", True)]
    if with_segment:
        leading.append(("SEGMENT", True))
    return rule_with_rest(("DESYNPUF_ID", "CLM_ID"), leading, columns)


BENEFICIARY_DERIVED = ("beneficiary_pk", "beneficiary_id", "birth_date", "death_date",
                       "sex_code", "race_code", "esrd_indicator")


def beneficiary_columns(raw_columns: Sequence[str]) -> list:
    return [
        hash_key("DESYNPUF_ID").alias("beneficiary_pk"),
        F.col("DESYNPUF_ID").alias("beneficiary_id"),
        parse_yyyymmdd("BENE_BIRTH_DT").alias("birth_date"),
        parse_yyyymmdd("BENE_DEATH_DT").alias("death_date"),
        F.col("BENE_SEX_IDENT_CD").alias("sex_code"),
        F.col("BENE_RACE_CD").alias("race_code"),
        F.col("BENE_ESRD_IND").alias("esrd_indicator"),
    ] + [F.col(c) for c in raw_columns]


def stage_beneficiaries(raw: DataFrame) -> DataFrame:
    """One row per patient id: the row with the latest death date text, then birth date text."""
    require_columns(raw, BENEFICIARY_REQUIRED, BENEFICIARY_DERIVED)
    cols = raw.columns
    clean = raw.select(*all_text(cols))
    winners = first_rows(clean, beneficiary_rule(cols), text=False)
    return winners.select(*beneficiary_columns(cols))


CLAIM_DERIVED = ("claim_pk", "beneficiary_id", "claim_id", "claim_segment", "claim_from_date",
                 "claim_thru_date", "claim_payment_amount", "admitting_icd9_diagnosis_code",
                 "primary_icd9_diagnosis_code")


def claim_columns(raw_columns: Sequence[str], kind: str, payment_scale: int = 0) -> list:
    """Typed claim columns, then the raw ones. ``kind`` is the claim type."""
    segmented = kind != "carrier"
    key_parts = ["DESYNPUF_ID", "CLM_ID"] + (["SEGMENT"] if segmented else [])
    out = [
        hash_key(*key_parts).alias("claim_pk"),
        F.col("DESYNPUF_ID").alias("beneficiary_id"),
        F.col("CLM_ID").alias("claim_id"),
    ]
    if segmented:
        out.append(F.col("SEGMENT").alias("claim_segment"))
    out += [
        parse_yyyymmdd("CLM_FROM_DT").alias("claim_from_date"),
        parse_yyyymmdd("CLM_THRU_DT").alias("claim_thru_date"),
    ]
    if segmented:
        out.append(parse_amount("CLM_PMT_AMT", payment_scale).alias("claim_payment_amount"))
    if kind == "inpatient":
        out.append(F.col("ADMTNG_ICD9_DGNS_CD").alias("admitting_icd9_diagnosis_code"))
    else:
        out.append(F.col("ICD9_DGNS_CD_1").alias("primary_icd9_diagnosis_code"))
    return out + [F.col(c) for c in raw_columns]


def _stage_claims(raw: DataFrame, kind: str, payment_scale: int = 0) -> DataFrame:
    segmented = kind != "carrier"
    required = CLAIM_REQUIRED + (("SEGMENT", "CLM_PMT_AMT") if segmented else ())
    required += ("ADMTNG_ICD9_DGNS_CD",) if kind == "inpatient" else ("ICD9_DGNS_CD_1",)
    require_columns(raw, required, CLAIM_DERIVED)
    cols = raw.columns
    clean = raw.select(*all_text(cols))
    winners = first_rows(clean, claim_rule(cols, segmented), text=False)
    return winners.select(*claim_columns(cols, kind, payment_scale))


def stage_inpatient_claims(raw: DataFrame, payment_scale: int = 0) -> DataFrame:
    """One row per (patient, claim id): the latest through date, from date, then segment.

    Payments keep ``payment_scale`` decimal places (0: whole units).
    """
    return _stage_claims(raw, "inpatient", payment_scale)


def stage_outpatient_claims(raw: DataFrame, payment_scale: int = 0) -> DataFrame:
    """As inpatient staging, exposing diagnosis slot 1 as the primary code."""
    return _stage_claims(raw, "outpatient", payment_scale)


def stage_carrier_claims(raw: DataFrame) -> DataFrame:
    """Physician claims: a two-part key, no segment and no payment."""
    return _stage_claims(raw, "carrier")


def stage_icd10_codes(code_lines: DataFrame) -> DataFrame:
    """One description per ICD-10 code, the smallest in code-point order."""
    return dedup_icd10_codes(parse_code_lines(code_lines))


def dedup_icd10_codes(parsed: DataFrame) -> DataFrame:
    """Parsed (ICD10_CODE, DESCRIPTION) rows to one row per code."""
    ranked = first_rows(parsed, WinnerRule(("ICD10_CODE",), (("DESCRIPTION", False),)), text=False)
    return ranked.select(F.col("ICD10_CODE").alias("icd10_code"),
                         F.col("DESCRIPTION").alias("icd10_description"))


def stage_ccsr_map(raw: DataFrame, quoted: bool = True) -> DataFrame:
    """One CCSR row per ICD-10 code after removing the outer single quotes of every value.

    ``quoted=False`` is for a table whose quotes were already removed on load.
    """
    require_columns(raw, [src for src, _ in CCSR_SOURCE_COLUMNS])
    cols = [src for src, _ in CCSR_SOURCE_COLUMNS]
    selected = raw.select(*cols)
    unquoted = strip_outer_quotes(selected) if quoted else selected.select(*all_text(cols))
    clean = unquoted.where(blank("ICD_10_CM_CODE") != "")
    rule = rule_with_rest(("ICD_10_CM_CODE",), (("ICD_10_CM_CODE_DESCRIPTION", False),), cols)
    ranked = first_rows(clean, rule, text=False)
    return ranked.select(*[F.col(src).alias(new) for src, new in CCSR_SOURCE_COLUMNS])


def stage_hcc_map(raw: DataFrame) -> DataFrame:
    """One crosswalk row per well-formed ICD-10 code with seven risk-model versions."""
    require_columns(raw, [src for src, _ in HCC_SOURCE_COLUMNS])
    cols = [src for src, _ in HCC_SOURCE_COLUMNS]
    clean = raw.select(*all_text(cols)).where(F.col("DIAGNOSIS_CODE").rlike(ICD10_CODE_PATTERN))
    rule = rule_with_rest(("DIAGNOSIS_CODE",), (("DESCRIPTION", False),), cols)
    ranked = first_rows(clean, rule, text=False)
    return ranked.select(*[F.col(src).alias(new) for src, new in HCC_SOURCE_COLUMNS])


def hcc_coefficients(hcc_map: DataFrame) -> DataFrame:
    """Distinct non-blank V28 categories, each with a NULL placeholder weight."""
    return (hcc_map.where(blank("cms_hcc_v28") != "")
                   .select(F.col("cms_hcc_v28").alias("hcc_category"))
                   .distinct()
                   .select("hcc_category", F.lit(None).cast("double").alias("hcc_coefficient")))
