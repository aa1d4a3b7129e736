"""Lines of physician claims, and what stays and procedures cost by them.

A physician claim has its first line in its own columns and further lines in a
table of their own, where restated lines appear again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.config import DEFAULT, Params
from claimwise.functions.columns import blank, parse_amount
from claimwise.operators.enrich import attach_ccsr, translate_diagnoses
from claimwise.operators.marts import category_key

LINE_KEY = ("DESYNPUF_ID", "CLM_ID", "LINE_NUM")
CENTS = "decimal(38,2)"
#: Days that share a join key when stays are matched to days of care.
BUCKET_DAYS = 32


def current_lines(carrier_lines: DataFrame) -> DataFrame:
    """One row per patient, claim and line number: the line with the greatest payment.

    Text that is no number comes last; ties go to the greatest service code, then
    to the greatest diagnosis.
    """
    ranked = F.max(F.struct(
        parse_amount("LINE_NCH_PMT_AMT", 10).alias("amount"), blank("HCPCS_CD").alias("HCPCS_CD"),
        blank("LINE_ICD9_DGNS_CD").alias("LINE_ICD9_DGNS_CD"),
        parse_amount("LINE_NCH_PMT_AMT", 2).alias("paid")))
    return carrier_lines.groupBy(*LINE_KEY).agg(ranked.alias("line")).select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("CLM_ID").alias("claim_id"), "LINE_NUM",
        F.col("line.HCPCS_CD").alias("service_code"), F.col("line.LINE_ICD9_DGNS_CD").alias("line_diagnosis"),
        F.coalesce("line.paid", F.lit(0)).cast(CENTS).alias("line_paid"))


def lines_without_claim(further: DataFrame, carrier: DataFrame) -> DataFrame:
    """Current lines that belong to no staged physician claim."""
    return further.join(carrier.select("beneficiary_id", "claim_id"), ["beneficiary_id", "claim_id"], "left_anti")


def claim_lines(carrier: DataFrame, further: DataFrame) -> DataFrame:
    """Every line of the staged physician claims: the first from the claim, the others from ``current_lines``."""
    first = carrier.select(
        "beneficiary_id", "claim_id", F.lit("1").alias("LINE_NUM"), blank("HCPCS_CD_1").alias("service_code"),
        blank("LINE_ICD9_DGNS_CD_1").alias("line_diagnosis"),
        F.coalesce(parse_amount("LINE_NCH_PMT_AMT_1", 2), F.lit(0)).cast(CENTS).alias("line_paid"))
    known = carrier.select("beneficiary_id", "claim_id")
    return first.unionByName(further.join(known, ["beneficiary_id", "claim_id"], "left_semi"))


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(CENTS)


def procedure_cost(lines: DataFrame, code_map: DataFrame, ccsr_map: DataFrame, params: Params = DEFAULT,
                   lookup_rows: dict[str, int] | None = None) -> DataFrame:
    """Lines, patients and payments per service code and first clinical category of the line's diagnosis."""
    bounds = lookup_rows or {}
    code = F.regexp_replace(F.upper(F.trim("line_diagnosis")), "[^A-Z0-9]", "")
    translated = translate_diagnoses(lines.withColumn("icd9_code", code), code_map, params, bounds.get("gem"))
    grouped = attach_ccsr(translated, ccsr_map, params, bounds.get("ccsr")).groupBy(
        F.upper(F.trim("service_code")).alias("procedure_code"), category_key().alias("ccsr_category"))
    return grouped.agg(F.count(F.lit(1)).alias("claim_lines"), F.count_distinct("beneficiary_id").alias("beneficiaries"),
                       _total("line_paid").alias("total_paid"))


def last_covered_day(first: str = "claim_from_date", last: str = "claim_thru_date") -> Column:
    """Last day of a claim; its first day if the last one is unknown or earlier."""
    return F.greatest(first, last)  # passes over NULL


def care_during_stay(inpatient: DataFrame, carrier: DataFrame, lines: DataFrame) -> DataFrame:
    """Every hospital stay with the physician claims that began on one of its days.

    A claim counts for one stay: of several that cover its first day, the one that
    began last, then the one with the smallest claim id. Days are matched, not
    claims: each patient has few days with care, however many claims, and a day meets only the
    stays of its own month or so.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    covering = (inpatient.where(F.col("claim_from_date").isNotNull())
                .select("beneficiary_id", F.col("claim_id").alias("stay"), F.col("claim_from_date").alias("first_day"),
                        last_covered_day().alias("last_day"))
                .withColumn("bucket", F.explode(F.sequence(bucket("first_day"), bucket("last_day")))))
    days = (carrier.where(F.col("claim_from_date").isNotNull())
            .select("beneficiary_id", F.col("claim_from_date").alias("day")).distinct()
            .withColumn("bucket", bucket("day")))
    chosen = (days.join(covering, ["beneficiary_id", "bucket"])
              .where(F.col("day").between(F.col("first_day"), F.col("last_day")))
              .groupBy("beneficiary_id", "day")
              .agg(F.min(F.struct((-F.unix_date("first_day")).alias("latest"), "stay")).alias("chosen"))
              .select("beneficiary_id", F.col("day").alias("claim_from_date"), "chosen.stay"))
    paid = lines.groupBy("beneficiary_id", "claim_id").agg(F.sum("line_paid").alias("paid"))
    physician = F.when(blank("PRF_PHYSN_NPI_1") != "", F.col("PRF_PHYSN_NPI_1"))
    care = (carrier.select("beneficiary_id", "claim_id", "claim_from_date", physician.alias("physician"))
            .join(chosen, ["beneficiary_id", "claim_from_date"])
            .join(paid, ["beneficiary_id", "claim_id"])
            .groupBy("beneficiary_id", F.col("stay").alias("claim_id"))
            .agg(F.count(F.lit(1)).alias("claims"), F.count_distinct("physician").alias("distinct_physicians"),
                 F.sum("paid").alias("paid")))
    return inpatient.join(care, ["beneficiary_id", "claim_id"], "left").select(
        "beneficiary_id", "claim_id", "claim_from_date", "claim_thru_date",
        F.coalesce("claim_payment_amount", F.lit(0)).cast(inpatient.schema["claim_payment_amount"].dataType).alias("stay_paid"),
        F.coalesce("claims", F.lit(0)).alias("physician_claims"),
        F.coalesce("distinct_physicians", F.lit(0)).alias("physicians"),
        F.coalesce("paid", F.lit(0)).cast(CENTS).alias("physician_paid"))
