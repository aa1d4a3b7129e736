"""Learn a weight per V28 risk category from patients' HCC sets and yearly paid amounts.

The default scores give every category a placeholder weight of
1.0. This fits a linear model: a patient's relative yearly cost (inpatient
and outpatient payments per year of claims, over the mean of all beneficiaries) is explained
by an intercept plus one indicator per HCC the patient has. The coefficient
of a category is its marginal relative cost, on the same scale as the
placeholder weights, so the result can be passed to ``weighted_risk_scores``.

The fit is Spark ML's distributed least squares: the normal equations are
summed over partitions, so only a K x K matrix (K categories) is collected
to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.enrich import hcc_rows
from claimwise.plans.storage import stored_copy


def yearly_paid(beneficiaries: DataFrame, inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Per staged beneficiary: paid amount per distinct calendar year of service (0 without claims)."""
    claims = (inpatient.select("beneficiary_id", "claim_payment_amount", "claim_from_date")
              .unionByName(outpatient.select("beneficiary_id", "claim_payment_amount",
                                             "claim_from_date")))
    per_patient = claims.groupBy("beneficiary_id").agg(
        F.sum(F.coalesce(F.col("claim_payment_amount"), F.lit(0))).cast("double").alias("paid"),
        F.count_distinct(F.year("claim_from_date")).alias("years"))
    return (beneficiaries.select("beneficiary_id").join(per_patient, "beneficiary_id", "left")
            .select("beneficiary_id",
                    (F.coalesce(F.col("paid"), F.lit(0.0))
                     / F.greatest(F.coalesce(F.col("years"), F.lit(1)), F.lit(1)))
                    .alias("yearly_paid")))


def fit_hcc_coefficients(fact: DataFrame, beneficiaries: DataFrame, inpatient: DataFrame,
                         outpatient: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """One row per category seen on staged patients: learned weight and patient count."""
    labels = yearly_paid(beneficiaries, inpatient, outpatient)
    mean = labels.agg(F.avg("yearly_paid").alias("mean_paid"))
    labels = (labels.crossJoin(F.broadcast(mean))
                    .select("beneficiary_id",
                            F.when(F.col("mean_paid") > 0, F.col("yearly_paid") / F.col("mean_paid"))
                             .otherwise(F.lit(0.0)).alias("label")))
    sets = stored_copy(
        hcc_rows(fact).select("beneficiary_id", F.col("cms_hcc_v28").alias("hcc_category")).distinct()
                      .join(beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_semi"),
        "patient-hccs")
    # One row per category (bounded by the crosswalk), so the global index is small.
    categories = sets.groupBy("hcc_category").agg(F.count(F.lit(1)).alias("patients"))
    categories = categories.withColumn(
        "idx", (F.row_number().over(Window.orderBy("hcc_category")) - 1).cast("int"))
    width = categories.count()
    indexed = sets.join(F.broadcast(categories.select("hcc_category", "idx")), "hcc_category")
    per_patient = indexed.groupBy("beneficiary_id").agg(F.collect_set("idx").alias("idx"))
    features = array_to_vector(F.transform(
        F.sequence(F.lit(0), F.lit(max(width, 1) - 1)),
        lambda i: F.when(F.array_contains(F.coalesce(F.col("idx"), F.array().cast("array<int>")), i),
                         F.lit(1.0)).otherwise(F.lit(0.0))))
    training = labels.join(per_patient, "beneficiary_id", "left").select(
        features.alias("features"), "label")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                             elasticNetParam=0.0, fitIntercept=True, standardization=False,
                             solver="normal").fit(training)
    weights = model.coefficients.toArray().tolist()
    spark = fact.sparkSession
    learned = spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)],
                                    "idx int, hcc_coefficient double")
    return (categories.join(learned, "idx")
                      .select("hcc_category", "hcc_coefficient",
                              F.col("patients").cast("long").alias("patients"),
                              F.lit(float(model.intercept)).alias("intercept")))
