"""Hot keys: spreading a busy patient over tasks must not change any result."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimwise.config import Params
from claimwise.operators.joins import spread_left_join
from claimwise.operators.marts import revenue_leakage_flags
from claimwise.plans.model import ClaimsModel
from claimwise.sources.tables import read_tables
from tests.compare import normalized


def test_spread_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 1), (None, 2)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, s string")
    spread = spread_left_join(big, small, "k", "v", hot_rows=5, buckets=4)
    plain = big.join(small, "k", "left")
    assert normalized(spread.select("k", "v", "s").collect()) == \
        normalized(plain.select("k", "v", "s").collect())


def test_leakage_flags_same_with_hot_patients(spark, data_dir):
    raw = read_tables(spark, f"{data_dir}/odd")
    fact = ClaimsModel(raw).fact
    plain = revenue_leakage_flags(fact, Params())
    spread = revenue_leakage_flags(fact, Params(hot_key_rows=3, salt_buckets=8))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert normalized(plain.collect()) == normalized(spread.collect())


def test_busy_patient_does_not_change_staging(spark, data_dir):
    raw = read_tables(spark, f"{data_dir}/odd")
    busiest = (raw.claims_carrier.groupBy("DESYNPUF_ID").count()
                  .orderBy(F.col("count").desc()).first())
    staged = ClaimsModel(raw).carrier
    keys = staged.where(F.col("beneficiary_id") == busiest.DESYNPUF_ID).count()
    distinct = (raw.claims_carrier.where(F.col("DESYNPUF_ID") == busiest.DESYNPUF_ID)
                   .select("CLM_ID").distinct().count())
    assert keys == distinct
