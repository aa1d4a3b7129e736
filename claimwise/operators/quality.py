"""Data tests. Each check returns its violations, so an empty result passes.

``quality_report`` runs every declared test of the model layers and reports
one failure count per test. All tests on one relation but those of accepted
values are folded into a single aggregation over that relation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ICD10_PATTERN = r"\A[A-Z0-9.]{3,8}\z"
ICD9_PATTERN = r"\A[0-9VE][A-Z0-9]{2,4}\z"


def check_not_null(df: DataFrame, column: str, show: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is NULL; '' is a value and passes."""
    return df.where(F.col(column).isNull()).select(*show, column)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with their number of rows."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_matches_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL value does not match the whole-value ``pattern``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern)).select(column)


def _outside(c: Column, lo, hi, strict: bool) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c <= F.lit(lo)) if strict else (c < F.lit(lo)))
    if hi is not None:
        cond = cond | ((c >= F.lit(hi)) if strict else (c > F.lit(hi)))
    return c.isNotNull() & cond


def check_between(df: DataFrame, column: str, lo=None, hi=None, strict: bool = False,
                  show: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL value lies outside the bounds (inclusive unless ``strict``)."""
    return df.where(_outside(F.col(column), lo, hi, strict)).select(*show, column)


def check_cost_reconciliation(inpatient: DataFrame, outpatient: DataFrame, costs: DataFrame,
                              tolerance: float = 0.05) -> DataFrame:
    """One row when allocated cost differs from staged payments by more than ``tolerance``."""
    paid = (inpatient.select("claim_payment_amount")
            .unionByName(outpatient.select("claim_payment_amount"))
            .agg(F.coalesce(F.sum("claim_payment_amount"), F.lit(0))
                  .cast("decimal(38,0)").alias("raw_paid_amount")))
    allocated = (costs.where(F.col("claim_type").isin("inpatient", "outpatient"))
                      .agg(F.coalesce(F.sum("allocated_claim_cost"), F.lit(0))
                            .cast("decimal(38,6)").alias("int_allocated_amount")))
    diff = F.abs(F.col("int_allocated_amount") - F.col("raw_paid_amount")).cast("decimal(38,6)")
    out = paid.crossJoin(allocated).select(
        "raw_paid_amount", "int_allocated_amount", diff.alias("absolute_diff"),
        F.when(F.col("raw_paid_amount") == 0, F.lit(0.0))
         .otherwise(diff.cast("double") / F.col("raw_paid_amount").cast("double"))
         .alias("pct_diff"))
    return out.where(F.col("pct_diff") > F.lit(tolerance))


def check_orphan_beneficiaries(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Distinct patient ids on the fact with no staged beneficiary row."""
    return (fact.select("beneficiary_id").distinct()
                .join(beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_anti"))


def check_claim_count(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame,
                      dx: DataFrame) -> DataFrame:
    """One row when the diagnosis rows name more distinct claims than staging holds."""
    staged = (inpatient.select("claim_pk").unionByName(outpatient.select("claim_pk"))
              .unionByName(carrier.select("claim_pk"))
              .agg(F.count_distinct("claim_pk").alias("staging_claim_count")))
    intermediate = dx.agg(F.count_distinct("claim_pk").alias("intermediate_claim_count"))
    return (intermediate.crossJoin(staged)
                        .where(F.col("intermediate_claim_count") > F.col("staging_claim_count")))


def check_allocation_sums(costs: DataFrame) -> DataFrame:
    """Claims whose allocated diagnosis costs do not add back up to the payment."""
    grouped = (costs.where(F.col("claim_payment_amount").isNotNull())
                    .groupBy("claim_pk", "claim_type")
                    .agg(F.first("claim_payment_amount").alias("claim_payment_amount"),
                         F.sum("allocated_claim_cost").cast("decimal(38,6)").alias("allocated_total"),
                         F.count(F.lit(1)).alias("diagnosis_rows")))
    gap = F.abs(F.col("allocated_total") - F.col("claim_payment_amount"))
    return (grouped.where(gap > F.col("diagnosis_rows") * F.lit(0.0000005))
                   .select("claim_pk", "claim_type", "claim_payment_amount", "allocated_total",
                           "diagnosis_rows"))


@dataclass(frozen=True)
class DeclaredTests:
    """The declared tests of one relation."""

    layer: str
    relation: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    patterns: tuple[tuple[str, str], ...] = ()
    accepted: tuple[tuple[str, tuple[str, ...]], ...] = ()
    at_least: tuple[tuple[str, float], ...] = ()


TIERS = ("low", "medium", "high", "very_high")
REASONS = ("no_icd10_mapping", "hcc_captured", "missing_hcc_vs_history", "review_needed")
CLAIM_TESTS = dict(not_null=("claim_pk", "beneficiary_id", "claim_id"), unique=("claim_pk",))
CODE_TESTS = dict(not_null=("icd10_code",), unique=("icd10_code",),
                  patterns=(("icd10_code", ICD10_PATTERN),))

# Declared tests per relation, by layer.
DECLARED = (
    DeclaredTests("seeds", "icd9_to_icd10_gem", not_null=("icd9_code", "icd10_code")),
    DeclaredTests("staging", "stg_beneficiaries", not_null=("beneficiary_pk", "beneficiary_id"),
                  unique=("beneficiary_pk",)),
    DeclaredTests("staging", "stg_claims_inpatient", **CLAIM_TESTS),
    DeclaredTests("staging", "stg_claims_outpatient", **CLAIM_TESTS),
    DeclaredTests("staging", "stg_claims_carrier", **CLAIM_TESTS),
    DeclaredTests("staging", "stg_icd10_codes", **CODE_TESTS),
    DeclaredTests("staging", "stg_ccs_mappings", **CODE_TESTS),
    DeclaredTests("staging", "stg_hcc_mappings", **CODE_TESTS),
    DeclaredTests("staging", "stg_hcc_coefficients", not_null=("hcc_category",),
                  unique=("hcc_category",)),
    DeclaredTests("intermediate", "int_icd9_to_icd10_map", not_null=("icd9_code", "icd10_code"),
                  unique=("icd9_code",),
                  patterns=(("icd9_code", ICD9_PATTERN), ("icd10_code", ICD10_PATTERN))),
    DeclaredTests("intermediate", "int_claims_with_diagnoses",
                  not_null=("claim_pk", "diagnosis_code", "icd9_code")),
    DeclaredTests("intermediate", "int_claims_with_ccs", not_null=("claim_pk", "diagnosis_code")),
    DeclaredTests("intermediate", "int_claims_with_hcc", not_null=("claim_pk", "diagnosis_code")),
    DeclaredTests("intermediate", "int_beneficiary_conditions", not_null=("beneficiary_id",),
                  unique=("beneficiary_id",)),
    DeclaredTests("intermediate", "int_claim_cost_by_diagnosis",
                  not_null=("claim_pk", "diagnosis_code"),
                  at_least=(("allocated_claim_cost", -1000000.0),)),
    DeclaredTests("intermediate", "int_mapping_coverage_by_claim_type", not_null=("claim_type",),
                  unique=("claim_type",)),
    DeclaredTests("marts", "mart_patient_risk_scores", not_null=("beneficiary_id", "risk_tier"),
                  unique=("beneficiary_id",), accepted=(("risk_tier", TIERS),),
                  at_least=(("total_hcc_score", 0.0),)),
    DeclaredTests("marts", "mart_high_cost_conditions",
                  not_null=("diagnosis_code", "is_high_cost"), unique=("diagnosis_code",)),
    DeclaredTests("marts", "mart_diagnosis_category_summary", not_null=("ccsr_category",),
                  unique=("ccsr_category",)),
    DeclaredTests("marts", "mart_risk_tier_cohorts", not_null=("cohort_id", "risk_tier"),
                  unique=("cohort_id",), accepted=(("risk_tier", TIERS),)),
    DeclaredTests("marts", "mart_revenue_leakage_flags", not_null=("claim_pk", "leakage_reason"),
                  unique=("claim_pk",), accepted=(("leakage_reason", REASONS),)),
)

REPORT_SCHEMA = "layer string, relation_name string, test_name string, column_name string, failures bigint"


def _failure_counts(spec: DeclaredTests, df: DataFrame) -> DataFrame:
    """Every test of one relation but accepted values, from one read of it.

    A relation with a unique key is grouped by it once: the groups tell
    repeated keys and carry the failures of the row-level tests along.
    """
    tests: list[tuple[str, str, Column]] = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    tests += [("matches_regex", c, F.col(c).isNotNull() & ~F.col(c).rlike(p)) for c, p in spec.patterns]
    tests += [("between", c, _outside(F.col(c), lo, None, False)) for c, lo in spec.at_least]
    names = [(name, c) for name, c, _ in tests]
    counts = [F.count_if(failed).alias(f"t{i}") for i, (_, _, failed) in enumerate(tests)]
    if spec.unique:
        (key,) = spec.unique
        groups = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), *counts)
        repeated = F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1))
        totals = groups.agg(*[F.coalesce(F.sum(f"t{i}"), F.lit(0)).alias(f"t{i}") for i in range(len(tests))],
                            repeated.alias(f"t{len(tests)}"))
        names.append(("unique", key))
    else:
        totals = df.agg(*counts)
    rows = F.array(*[F.struct(F.lit(name).alias("test_name"), F.lit(c).alias("column_name"),
                              F.col(f"t{i}").cast("long").alias("failures")) for i, (name, c) in enumerate(names)])
    return totals.select(F.inline(rows))


def _relation_counts(spec: DeclaredTests, df: DataFrame) -> list[DataFrame]:
    out = [_failure_counts(spec, df)]
    for c, values in spec.accepted:
        out.append(check_accepted_values(df, c, values).agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit("accepted_values").alias("test_name"),
                           F.lit(c).alias("column_name"), "failures"))
    return [d.select(F.lit(spec.layer).alias("layer"), F.lit(spec.relation).alias("relation_name"),
                     "test_name", "column_name", "failures") for d in out]


def _single_row_test(layer: str, name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("relation_name"),
        F.lit("custom").alias("test_name"), F.lit(None).cast("string").alias("column_name"),
        "failures")


def quality_report(relations: dict[str, DataFrame], custom: dict[str, DataFrame] | None = None,
                   layer: str | None = None) -> DataFrame:
    """Failure count of every declared test, for one layer or all.

    ``relations`` maps relation names to DataFrames; ``custom`` maps the names
    of whole-relation tests to their violation DataFrames.
    """
    parts: list[DataFrame] = []
    for spec in DECLARED:
        if layer is not None and spec.layer != layer:
            continue
        parts.extend(_relation_counts(spec, relations[spec.relation]))
    for name, violations in (custom or {}).items():
        if layer is None or layer == "tests":
            parts.append(_single_row_test("tests", name, violations))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(*[F.col(c) for c in ("layer", "relation_name", "test_name", "column_name")],
                         F.col("failures").cast("long"))
