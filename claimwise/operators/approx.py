"""Approximate summaries for dashboards: sketch-based distinct counts and percentiles.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``). A
sketch keeps exact entries while a group is small and switches to registers
only for large groups, so small counts come out exact and large ones within
a fraction of a percent at ``lg_k = 14``. Each group then aggregates a sketch
of fixed size instead of a set of all its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.operators.marts import MONEY, category_key, condition_key

SKETCH_LG_K = 14


def approx_distinct(c: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("long")


def approx_code_patient_counts(costs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per condition code: exact rows, estimated distinct patients and claims."""
    return costs.groupBy(condition_key(costs).alias("diagnosis_code")).agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        approx_distinct("beneficiary_id", lg_k).alias("approx_beneficiaries"),
        approx_distinct("claim_pk", lg_k).alias("approx_claims"))


def approx_category_patients(costs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per first clinical category: exact rows and cost, estimated patients and claims."""
    return costs.groupBy(category_key().alias("ccsr_category")).agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.sum(F.coalesce(F.col("allocated_claim_cost"), F.lit(0).cast(MONEY)))
         .cast(MONEY).alias("total_allocated_cost"),
        approx_distinct("beneficiary_id", lg_k).alias("approx_beneficiaries"),
        approx_distinct("claim_pk", lg_k).alias("approx_claims"))


def approx_high_cost_cutoff(costs: DataFrame, p: float = 0.90, accuracy: int = 10_000) -> DataFrame:
    """Estimated percentile ``p`` of per-code allocated cost, and the codes at or above it.

    ``percentile_approx`` keeps a bounded summary whose rank error is at most
    ``1 / accuracy`` of the number of codes.
    """
    totals = costs.groupBy(condition_key(costs).alias("code")).agg(
        F.sum(F.coalesce(F.col("allocated_claim_cost"), F.lit(0).cast(MONEY))).alias("total"))
    cutoff = totals.agg(F.count(F.lit(1)).alias("code_count"),
                        F.percentile_approx(F.col("total").cast("double"), p, accuracy)
                         .alias("approx_cutoff"))
    flagged = totals.crossJoin(F.broadcast(cutoff)).agg(
        F.first("code_count").alias("code_count"),
        F.first("approx_cutoff").alias("approx_cutoff"),
        F.count_if(F.col("total").cast("double") >= F.col("approx_cutoff"))
         .alias("approx_high_cost_codes"))
    return flagged.select(F.col("code_count").cast("long"), "approx_cutoff",
                          F.col("approx_high_cost_codes").cast("long"))
