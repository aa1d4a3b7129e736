"""Back-test of learned risk weights: fit on earlier years, predict the last one.

The weights solve ordinary least squares. Spark counts, over all patients and
fit years, how often two categories occur together and what was paid with
each; that table has one row per pair of categories, so the solution itself
is a small matrix step whatever the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.columns import blank
from claimwise.plans.storage import stored_copy

# Stands for the base amount, which every patient and year has; no category has an empty name.
BASE = ""


def patient_years(fact: DataFrame, inpatient: DataFrame, outpatient: DataFrame, scores: DataFrame,
                  years: Sequence[int]) -> DataFrame:
    """One row per scored patient and year: tier, sorted V28 categories and paid amount."""
    grid = scores.select("beneficiary_id", "risk_tier",
                         F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    hccs = (fact.where(blank("cms_hcc_v28") != "")
                .groupBy("beneficiary_id", F.year("claim_from_date").alias("year"))
                .agg(F.array_sort(F.collect_set("cms_hcc_v28")).alias("hccs")))
    columns = ("beneficiary_id", "claim_from_date", "claim_payment_amount")
    paid = (inpatient.select(*columns).unionByName(outpatient.select(*columns))
            .groupBy("beneficiary_id", F.year("claim_from_date").alias("year"))
            .agg(F.sum("claim_payment_amount").alias("paid")))
    return (grid.join(hccs, ["beneficiary_id", "year"], "left")
                .join(paid, ["beneficiary_id", "year"], "left")
                .select("beneficiary_id", "risk_tier", "year",
                        F.coalesce("hccs", F.array().cast("array<string>")).alias("hccs"),
                        F.coalesce("paid", F.lit(0)).alias("paid")))


def least_squares_weights(pairs: DataFrame) -> dict[str, float]:
    """Weight per category, and the base amount under ``BASE``, of the best linear fit of ``paid``."""
    terms = pairs.select("paid", F.concat(F.array(F.lit(BASE)), F.col("hccs")).alias("terms"))
    together = (terms.select("paid", "terms", F.explode("terms").alias("a"))
                     .select("paid", "a", F.explode("terms").alias("b"))
                     .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("paid").cast("double").alias("paid"))).collect()
    names = sorted({row.a for row in together})
    at = {name: i for i, name in enumerate(names)}
    counts, paid = np.zeros((len(names), len(names))), np.zeros(len(names))
    for row in together:
        counts[at[row.a], at[row.b]] = row.n
        if row.a == row.b:
            paid[at[row.a]] = row.paid
    if not names:
        return {BASE: 0.0}
    return dict(zip(names, np.linalg.lstsq(counts, paid, rcond=None)[0].tolist()))


def _predicted(weights: dict[str, float]) -> Column:
    """Base amount plus the weights of ``hccs``; a category without a weight adds nothing."""
    hccs = sorted(set(weights) - {BASE})
    table = F.map_from_arrays(F.array(*[F.lit(h) for h in hccs]).cast("array<string>"),
                              F.array(*[F.lit(weights[h]) for h in hccs]).cast("array<double>"))
    return F.aggregate("hccs", F.lit(weights[BASE]),
                       lambda total, hcc: total + F.coalesce(F.try_element_at(table, hcc), F.lit(0.0)))


def hcc_weight_backtest(fact: DataFrame, inpatient: DataFrame, outpatient: DataFrame, scores: DataFrame,
                        fit_years: Sequence[int] = (2008, 2009), holdout_year: int = 2010) -> DataFrame:
    """Prediction error per risk tier, for the years the weights were learned from and the year held out.

    ``baseline_rmse`` is the error of predicting the mean of the fit years for everyone.
    """
    pairs = stored_copy(patient_years(fact, inpatient, outpatient, scores, (*fit_years, holdout_year)),
                        "patient-years")
    fit = pairs.where(F.col("year").isin(list(fit_years)))
    weights = least_squares_weights(fit)
    mean = fit.agg(F.avg(F.col("paid").cast("double"))).first()[0] or 0.0
    paid = F.col("paid").cast("double")

    def rmse(predicted: Column) -> Column:
        return F.sqrt(F.avg(F.pow(paid - predicted, F.lit(2.0))))

    split = F.when(F.col("year") == holdout_year, "holdout").otherwise("fit")
    return (pairs.withColumn("predicted", _predicted(weights))
                 .groupBy(split.alias("split"), "risk_tier")
                 .agg(F.count(F.lit(1)).alias("pairs"),
                      F.sum("paid").cast("decimal(38,0)").alias("actual_paid"),
                      F.sum("predicted").alias("predicted_paid"),
                      rmse(F.col("predicted")).alias("rmse"), rmse(F.lit(mean)).alias("baseline_rmse")))
