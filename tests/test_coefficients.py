"""Learned risk weights recover known per-category costs on made-up patients."""

from __future__ import annotations

from decimal import Decimal

from claimwise.operators.coefficients import fit_hcc_coefficients

TRUE_WEIGHTS = {"10": 2.0, "20": 0.5, "30": 1.0}


def test_fit_recovers_weights(spark):
    sets = [(), ("10",), ("20",), ("30",), ("10", "20"), ("20", "30"), ("10", "30"),
            ("10", "20", "30")]
    patients, fact_rows, claims = [], [], []
    for i in range(240):
        pid = f"P{i:04d}"
        hccs = sets[i % len(sets)]
        patients.append((pid,))
        for h in hccs:
            fact_rows.append((pid, True, h))
        relative = 1.0 + sum(TRUE_WEIGHTS[h] for h in hccs)
        claims.append((pid, Decimal(int(relative * 1000)), "2008-03-01"))
    fact = spark.createDataFrame(fact_rows, "beneficiary_id string, has_hcc_match boolean, "
                                            "cms_hcc_v28 string")
    bens = spark.createDataFrame(patients, "beneficiary_id string")
    inpatient = spark.createDataFrame(claims, "beneficiary_id string, claim_payment_amount "
                                              "decimal(38,0), claim_from_date string") \
        .selectExpr("beneficiary_id", "claim_payment_amount", "cast(claim_from_date as date) as claim_from_date")
    outpatient = inpatient.where("false")
    rows = {r.hcc_category: r for r in fit_hcc_coefficients(fact, bens, inpatient, outpatient,
                                                            reg_param=0.0).collect()}
    mean = sum(1.0 + sum(TRUE_WEIGHTS[h] for h in sets[i % len(sets)]) for i in range(240)) / 240
    for h, w in TRUE_WEIGHTS.items():
        assert abs(rows[h].hcc_coefficient - w / mean) < 1e-6
        assert rows[h].patients == 120
