"""Approximate summaries stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest

from claimwise.operators import approx, marts
from claimwise.plans.model import ClaimsModel
from claimwise.sources.tables import read_tables


@pytest.fixture(scope="module")
def costs(spark, data_dir):
    return ClaimsModel(read_tables(spark, f"{data_dir}/sf0.01")).costs


def within(estimate, exact):
    return estimate == exact if exact <= 10 else abs(estimate - exact) <= 0.05 * exact


def test_code_counts(costs):
    exact = {r.diagnosis_code: r for r in marts.cost_per_code(costs).collect()}
    estimated = approx.approx_code_patient_counts(costs).collect()
    assert len(estimated) == len(exact)
    for r in estimated:
        e = exact[r.diagnosis_code]
        assert r.diagnosis_rows == e.diagnosis_rows
        assert within(r.approx_beneficiaries, e.beneficiaries)
        assert within(r.approx_claims, e.claims)


def test_category_counts(costs):
    exact = {r.ccsr_category: r for r in marts.diagnosis_category_summary(costs).collect()}
    for r in approx.approx_category_patients(costs).collect():
        e = exact[r.ccsr_category]
        assert (r.diagnosis_rows, r.total_allocated_cost) == (e.diagnosis_rows, e.total_allocated_cost)
        assert within(r.approx_beneficiaries, e.beneficiaries)
        assert within(r.approx_claims, e.claims)


def test_cutoff_rank_error(costs):
    per_code = marts.in_ranges(marts.cost_per_code(costs), "total_allocated_cost", "cost-per-code")
    low = marts.continuous_percentile(per_code, "total_allocated_cost", 0.89).first().cutoff
    high = marts.continuous_percentile(per_code, "total_allocated_cost", 0.91).first().cutoff
    row = approx.approx_high_cost_cutoff(costs).first()
    assert row.code_count == per_code.count()
    assert float(low) <= row.approx_cutoff <= float(high)
    flagged = per_code.where(per_code.total_allocated_cost >= row.approx_cutoff).count()
    assert row.approx_high_cost_codes == flagged
