"""What happens to patients over time: episodes of care, changes of home and health, returns, and the order of diagnoses.

Patient-keyed windows run over a patient's days or years, never over claims, so
a patient with very many claims does not fill one task.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import blank
from claimwise.operators.analyses import CHRONIC_CONDITIONS
from claimwise.operators.lines import last_covered_day
from claimwise.operators.marts import category_key
from claimwise.plans.storage import stored_copy


def care_episodes(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame, gap_days: int = 7) -> DataFrame:
    """Chains of claims of one patient of which each begins at most ``gap_days`` after the last day covered so far.

    Claims that begin on the same day are added up first. An episode starts
    where a day lies further than the gap behind the latest end before it.
    """
    kinds = {"inpatient": inpatient, "outpatient": outpatient, "carrier": carrier}
    money = inpatient.schema["claim_payment_amount"].dataType
    stacked = reduce(DataFrame.unionByName, [claims.select(
        "beneficiary_id", F.col("claim_from_date").alias("day"), last_covered_day().alias("last_day"),
        F.lit(kind).alias("kind"),
        (F.col("claim_payment_amount") if kind != "carrier" else F.lit(None)).cast(money).alias("paid"))
        for kind, claims in kinds.items()])
    counts = [F.count_if(F.col("kind") == kind).alias(f"{kind}_claims") for kind in kinds]
    days = stacked.where(F.col("day").isNotNull()).groupBy("beneficiary_id", "day").agg(
        F.max("last_day").alias("last_day"), *counts, F.sum("paid").alias("paid"))
    in_order = Window.partitionBy("beneficiary_id").orderBy("day")
    covered = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = covered.isNull() | (F.date_diff("day", covered) > gap_days)
    episodes = (days.withColumn("starts", starts.cast("int"))
                .withColumn("episode", F.sum("starts").over(in_order))
                .groupBy("beneficiary_id", "episode")
                .agg(F.min("day").alias("episode_start"), F.max("last_day").alias("episode_end"),
                     *[F.sum(f"{kind}_claims").alias(f"{kind}_claims") for kind in kinds],
                     F.coalesce(F.sum("paid"), F.lit(0)).cast(money).alias("total_paid")))
    return episodes.select("beneficiary_id", "episode_start", "episode_end",
                           (F.date_diff("episode_end", "episode_start") + 1).alias("length_days"),
                           *[f"{kind}_claims" for kind in kinds], "total_paid")


def beneficiary_history(years: DataFrame) -> DataFrame:
    """Longest runs of consecutive years in which a patient's area and chronic conditions stayed the same.

    All rows of a patient and year describe that year together: its area is the
    greatest pair of codes, and a condition counts when any row says so. A missing
    year ends a period.
    """
    flags = [F.max(F.when(F.col(c) == "1", F.lit(c))).alias(c) for c in CHRONIC_CONDITIONS]
    yearly = (years.where(F.col("SUMMARY_YEAR").rlike(r"\A[0-9]{4}\z"))
              .groupBy(F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("SUMMARY_YEAR").cast("int").alias("year"))
              .agg(F.max(F.struct(blank("SP_STATE_CODE").alias("state_code"), blank("BENE_COUNTY_CD").alias("county_code")))
                    .alias("area"), *flags)
              .select("beneficiary_id", "year",
                      F.struct("area.state_code", "area.county_code",
                               F.concat_ws(", ", *CHRONIC_CONDITIONS).alias("conditions")).alias("state")))
    latest = years.where(F.col("SUMMARY_YEAR").rlike(r"\A[0-9]{4}\z")).agg(F.max("SUMMARY_YEAR").cast("int").alias("latest"))
    in_order = Window.partitionBy("beneficiary_id").orderBy("year")
    goes_on = (F.lag("year").over(in_order) == F.col("year") - 1) & (F.lag("state").over(in_order) == F.col("state"))
    return (yearly.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("period", F.sum("starts").over(in_order))
            .groupBy("beneficiary_id", "period", "state")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .crossJoin(F.broadcast(latest))  # one row
            .select("beneficiary_id", "first_year", "last_year", "state.state_code", "state.county_code",
                    "state.conditions", (F.col("last_year") == F.col("latest")).alias("is_current")))


def readmission_curve(stays: DataFrame, readmissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per clinical category of the main diagnosis: the share of stays without a readmission, day by day.

    A stay whose patient has not returned counts as observed up to the latest
    admission of all, and leaves the stays at risk after that many days.
    """
    main = diagnoses.where("claim_type = 'inpatient' AND diagnosis_position = 'ICD9_DGNS_CD_1'").select(
        "beneficiary_id", "claim_id", "ccsr_category_1")
    latest = stays.agg(F.max("claim_from_date").alias("latest"))
    observed = F.greatest(F.date_diff("latest", "claim_thru_date"), F.lit(0))
    times = (readmissions.where(F.col("claim_thru_date").isNotNull())
             .join(main, ["beneficiary_id", "claim_id"], "left")
             .crossJoin(F.broadcast(latest))  # one row
             .groupBy(category_key().alias("ccsr_category"), F.coalesce("days_to_next", observed).alias("day"))
             .agg(F.count(F.lit(1)).alias("stays"), F.count("days_to_next").alias("readmitted")))
    # From here on there is a row per category and day.
    latest_first = Window.partitionBy("ccsr_category").orderBy(F.col("day").desc())
    in_order = Window.partitionBy("ccsr_category").orderBy("day")
    left = 1 - F.col("readmitted") / F.col("at_risk")
    return (times.withColumn("at_risk", F.sum("stays").over(latest_first)).where("readmitted > 0")
            .select("ccsr_category", "day", "at_risk", "readmitted", F.product(left).over(in_order).alias("share_left")))


def diagnosis_order(diagnoses: DataFrame, significance: float = 0.05, least_variance: float = 5.0) -> DataFrame:
    """Pairs of clinical categories with how many patients had the first one first, against chance.

    A patient counts for a pair when their earliest date with either category shows only one of
    them. By chance they would begin with ``a`` as often as ``a`` stands alone among
    the dates on which only one of the two appears. Pairs with enough variance are tested
    two-sided, at a level divided by the number of tests.
    """
    per_category = (diagnoses.where(F.col("claim_from_date").isNotNull() & (F.trim("ccsr_category_1") != ""))
                    .groupBy("beneficiary_id", F.col("ccsr_category_1").alias("category"))
                    .agg(F.array_sort(F.collect_set("claim_from_date")).alias("days")))  # bounded by the calendar
    sets = per_category.groupBy("beneficiary_id").agg(
        F.array_sort(F.collect_list(F.struct("category", "days"))).alias("own"))  # bounded by the category system
    pairs = (sets.select("own", F.posexplode("own").alias("at", "a"))
             .select("a", F.explode(F.expr("slice(own, at + 2, size(own))")).alias("b"))
             .where(F.col("a.days")[0] != F.col("b.days")[0])
             .select(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
                     (F.col("a.days")[0] < F.col("b.days")[0]).alias("a_first"),
                     F.size("a.days").alias("in_a"), F.size("b.days").alias("in_b"),
                     F.size(F.array_intersect("a.days", "b.days")).alias("both")))
    chance = (F.col("in_a") - F.col("both")) / (F.col("in_a") + F.col("in_b") - 2 * F.col("both"))
    counted = stored_copy(pairs.withColumn("p", chance).groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if("a_first").alias("a_first"),
        F.sum("p").alias("expected_a_first"), F.sum(F.col("p") * (1 - F.col("p"))).alias("variance")), "diagnosis-order")
    tested = F.col("variance") >= least_variance
    bound = NormalDist().inv_cdf(1 - significance / 2 / max(counted.where(tested).count(), 1))
    score = F.abs(F.col("a_first") - F.col("expected_a_first")) / F.sqrt("variance")
    return counted.withColumn("is_significant", F.when(tested, score >= bound).otherwise(False))
