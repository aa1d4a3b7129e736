"""Physical plans: lookups broadcast, no Python evaluation, narrow shuffles."""

from __future__ import annotations

import pytest

from claimwise import jobs
from tests.raw_builders import write_raw_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_fact_broadcasts_all_three_lookups(spark, folder):
    plan = plan_of(jobs.attach_hcc(spark, folder))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["attach_hcc", "allocate_claim_cost", "revenue_leakage_flags",
                                  "high_cost_conditions", "beneficiary_conditions"])
def test_no_python_in_the_plan(spark, folder, name):
    df = getattr(jobs, name)(spark, folder) if name != "revenue_leakage_flags" else \
        jobs.model(spark, folder).leakage
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_staging_limits_each_key_group(spark, folder):
    plan = jobs.stage_carrier_claims(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_unpivot_does_not_shuffle(spark, folder):
    m = jobs.model(spark, folder)
    dx_plan = plan_of(m.diagnoses)
    staged = sum(plan_of(d).count("Exchange") for d in (m.inpatient, m.outpatient, m.carrier))
    assert dx_plan.count("Exchange hashpartitioning") == staged
    assert "Generate" in dx_plan


def test_allocation_counts_slots_before_they_become_rows(spark, folder):
    plan = jobs.model(spark, folder).costs._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate inline", 1)
    first_window = next(line for line in below.splitlines() if "Window [" in line)
    assert "Window [" not in above and "diagnosis_count_in_claim" in first_window


def test_ranking_codes_never_gathers_them_in_one_task(spark, folder):
    plan = jobs.model(spark, folder).high_cost._jdf.queryExecution().optimizedPlan().toString()
    rankings = [line for line in plan.splitlines() if "dense_rank" in line and "Window [" in line]
    assert rankings and all("[_range" in line for line in rankings)


@pytest.mark.parametrize("relation", ["leakage", "high_cost"])
def test_result_reads_stored_rows_instead_of_building_the_fact_again(spark, folder, relation):
    plan = getattr(jobs.model(spark, folder), relation)._jdf.queryExecution().optimizedPlan().toString()
    assert "ICD9_DGNS_CD" not in plan


def test_physician_claims_are_not_shuffled_to_count_their_diagnoses(spark, folder):
    m = jobs.model(spark, folder)
    counted = [line for line in m.costs._jdf.queryExecution().optimizedPlan().toString().splitlines()
               if "Window [" in line and "diagnosis_count_in_claim" in line]
    assert len(counted) == 1
    plan = plan_of(m.costs)
    staged = sum(plan_of(d).count("Exchange hashpartitioning") for d in (m.inpatient, m.outpatient, m.carrier, m.carrier))
    lookups = sum(plan_of(d).count("Exchange hashpartitioning") for d in (m.code_map, m.ccsr_map, m.hcc_map))
    assert plan.count("Exchange hashpartitioning") <= staged + lookups + 1


def test_claims_of_two_types_share_a_divisor_only_under_one_key(spark, tmp_path):
    claim = {"DESYNPUF_ID": "P1", "SEGMENT": "1", "CLM_ID": "7", "CLM_PMT_AMT": "60", "ICD9_DGNS_CD_1": "4019"}
    raw = write_raw_tables(spark, tmp_path, {
        "claims_inpatient": [claim], "claims_outpatient": [claim | {"ICD9_DGNS_CD_2": "25000"}],
        # Both physician claims are made up; the second has a separator in its id and so the key of the others.
        "claims_carrier": [claim, claim | {"CLM_ID": "7|1", "ICD9_DGNS_CD_2": "25000"}]})
    counts = jobs.ClaimsModel(raw).costs.groupBy("claim_type", "claim_id").agg({"diagnosis_count_in_claim": "max"})
    assert {tuple(r) for r in counts.collect()} == {
        ("inpatient", "7", 5), ("outpatient", "7", 5), ("carrier", "7", 1), ("carrier", "7|1", 5)}


def test_leakage_shuffles_only_claims_that_may_share_a_key(spark, folder):
    plan = jobs.model(spark, folder).leakage._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Window [collect_list(_type_hccs"):]
    assert "= carrier" in below.split("Relation [", 1)[0]
