"""Payments compared: with what peers are paid, and added up along every dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.config import DEFAULT, Params
from claimwise.functions.columns import blank
from claimwise.operators.joins import bounded_broadcast
from claimwise.operators.marts import MONEY, category_key

CUBE = ("claim_type", "ccsr_category", "claim_year")
#: Sketches of 2**14 registers err by less than 1 % as a rule, and count a few patients exactly.
SKETCH_SIZE = 14


def payment_outliers(inpatient: DataFrame, spreads: float = 5.0, params: Params = DEFAULT) -> DataFrame:
    """Stays with a payment further than ``spreads`` times the usual distance from the median of their diagnosis group.

    Both medians come from counts of distinct values, which are added up where the rows are
    read, so a large group never fills one task with its rows.
    """
    stays = inpatient.where(F.col("claim_payment_amount").isNotNull()).select(
        "beneficiary_id", "claim_id", blank("CLM_DRG_CD").alias("drg_code"), "claim_payment_amount")

    def beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return rows.join(bounded_broadcast(groups, params.lookup_broadcast_rows), "drg_code")

    middle = stays.groupBy("drg_code").agg(F.count(F.lit(1)).alias("peer_claims"),
                                           F.percentile("claim_payment_amount", 0.5).alias("peer_median"))
    distance = F.abs(F.col("claim_payment_amount") - F.col("peer_median"))
    placed = beside(stays, middle)
    spread = placed.groupBy("drg_code").agg(F.percentile(distance, 0.5).alias("peer_spread"))
    return beside(placed, spread).select(
        "beneficiary_id", "claim_id", "drg_code", "claim_payment_amount", "peer_claims", "peer_median", "peer_spread",
        (distance > spreads * F.col("peer_spread")).alias("is_outlier"))


def cost_cube(costs: DataFrame) -> DataFrame:
    """Diagnosis rows, cost and estimated patients by claim type, category and year, with every subtotal.

    The finest level is counted once, with a sketch of its patients. Coarser
    levels merge those rows, so patients with several categories are not counted again. 'ALL' stands
    for a dimension that is summed up.
    """
    year = F.coalesce(F.year("claim_from_date").cast("string"), F.lit("UNKNOWN"))
    finest = costs.groupBy("claim_type", category_key().alias("ccsr_category"), year.alias("claim_year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("allocated_claim_cost").alias("cost"),
        F.hll_sketch_agg("beneficiary_id", SKETCH_SIZE).alias("patients"))
    return finest.cube(*CUBE).agg(
        F.sum("rows").alias("diagnosis_rows"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("total_allocated_cost"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_beneficiaries"),
    ).select(*[F.coalesce(name, F.lit("ALL")).alias(name) for name in CUBE],
             "diagnosis_rows", "total_allocated_cost", "approx_beneficiaries")
