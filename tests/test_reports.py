"""Reports and work lists against rows worked out by hand, ties at the cut included.

Patients, claims and codes are made up for the test.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from claimwise.config import Params
from claimwise.operators import analyses, enrich, marts, reports, staging

DAY = datetime.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_risk_beneficiaries_break_ties_by_id(spark):
    scores = spark.createDataFrame(
        [("P3", 2.0, "high", "38"), ("P1", 2.0, "high", ""), ("P2", 3.5, "very_high", "38, 85"), ("P4", 0.1, "low", "")],
        "beneficiary_id string, total_hcc_score double, risk_tier string, top_hccs string")
    assert rows(reports.top_risk_beneficiaries(scores, 2)) == [("P2", 3.5, "very_high", "38, 85"), ("P1", 2.0, "high", "")]
    assert rows(reports.risk_tier_distribution(scores)) == [("high", 2), ("low", 1), ("very_high", 1)]


def test_top_cost_diagnoses_show_only_high_cost_codes(spark):
    codes = spark.createDataFrame(
        [("I10", 50, 3, 2, True), ("E11", 50, 1, 2, True), ("Z00", 70, 9, 1, False), ("J45", 90, 4, 1, True)],
        "diagnosis_code string, total_allocated_cost int, beneficiaries long, cost_rank long, is_high_cost boolean")
    assert rows(reports.top_cost_diagnoses(codes, 2)) == [("J45", 90, 4, 1), ("E11", 50, 1, 2)]


def test_top_spend_categories_break_ties_by_name(spark):
    summary = spark.createDataFrame([("CIR007", 5, 1, 1), ("END002", 9, 2, 3), ("BLD001", 5, 4, 4)],
                                    "ccsr_category string, total_allocated_cost int, beneficiaries long, claims long")
    assert rows(reports.top_spend_categories(summary, 2)) == [("END002", 9, 2, 3), ("BLD001", 5, 4, 4)]


def test_top_risk_cohorts_break_ties_by_cohort(spark):
    cohorts = spark.createDataFrame(
        [("b", "high", "75-84", "1", "1", 4, 2.0), ("a", "high", "85+", "2", "1", 1, 2.0), ("c", "low", "65-74", "1", "2", 7, 0.2)],
        "cohort_id string, risk_tier string, age_band string, sex_code string, race_code string, "
        "beneficiary_count long, avg_total_hcc_score double")
    assert rows(reports.top_risk_cohorts(cohorts, 1)) == [("high", "85+", "2", "1", 1, 2.0)]


def test_leakage_reports_with_a_claim_key_of_two_types(spark):
    flags = spark.createDataFrame(
        [("k2", "outpatient", "C2", True), ("k2", "inpatient", "C2b", True), ("k1", "carrier", "C1", False),
         ("k3", "inpatient", "C3", False), ("k4", "inpatient", "C4", False)],
        "claim_pk string, claim_type string, claim_id string, is_potential_revenue_leakage boolean"
    ).selectExpr("*", "'P1' AS beneficiary_id", "'missing_hcc_vs_history' AS leakage_reason",
                 "1L AS missing_hcc_count", "'38' AS missing_hcc_categories")
    assert [r[0] for r in rows(reports.leakage_candidates(flags))] == ["C2b", "C2"]
    assert [r[0] for r in rows(reports.leakage_candidates(flags, 1))] == ["C2b"]
    assert rows(reports.leakage_rate_by_claim_type(flags)) == [
        ("outpatient", 1, 1, 1.0), ("inpatient", 3, 1, 0.3333), ("carrier", 1, 0, 0.0)]


def test_coverage_report_rounds_to_six_places(spark):
    fact = spark.createDataFrame(
        [("outpatient", True, True, False), ("carrier", True, True, False), ("carrier", True, False, False),
         ("carrier", False, False, False)],
        "claim_type string, has_icd9_to_icd10_map boolean, has_ccsr_match boolean, has_hcc_match boolean")
    assert rows(reports.coverage_report(enrich.mapping_coverage(fact))) == [
        ("carrier", 3, 2, 1, 0, 0.666667, 0.333333, 0.0), ("outpatient", 1, 1, 1, 0, 1.0, 1.0, 0.0)]


def test_unmapped_codes_count_each_payment_once(spark):
    # Claim k1 names the code twice; its key also belongs to a carrier claim, which has no payment.
    translated = spark.createDataFrame(
        [("V1", "k1", "inpatient", "P1", 10, False), ("V1", "k1", "inpatient", "P1", 10, False),
         ("V1", "k1", "carrier", "P1", None, False), ("V1", "k2", "outpatient", "P2", -3, False),
         ("401", "k2", "outpatient", "P2", -3, True)],
        "icd9_code string, claim_pk string, claim_type string, beneficiary_id string, "
        "claim_payment_amount int, has_icd9_to_icd10_map boolean"
    ).selectExpr("* EXCEPT (claim_payment_amount)", "CAST(claim_payment_amount AS decimal(38,0)) AS claim_payment_amount")
    assert rows(reports.unmapped_icd9_codes(translated)) == [("V1", 4, 2, 2, Decimal(7))]


def test_orphans_and_shared_claim_keys(spark):
    def claims(*values):
        return spark.createDataFrame(values, "claim_pk string, beneficiary_id string, claim_id string, paid int").selectExpr(
            "claim_pk", "beneficiary_id", "claim_id", "CAST(paid AS decimal(38,0)) AS claim_payment_amount")
    inpatient = claims(("k1", "P1", "C1", 10), ("k2", "P9", "C2", 5), ("k3", "P9", "C3", None))
    outpatient = claims(("k1", "P1", "C1", 7))
    carrier = claims(("k4", "P9", "C4", None)).drop("claim_payment_amount")
    known = spark.createDataFrame([("P1",)], "beneficiary_id string")
    assert sorted(rows(reports.orphan_claim_detail(inpatient, outpatient, carrier, known))) == [
        ("carrier", 1, 1, 1, Decimal(0)), ("inpatient", 3, 2, 1, Decimal(5)), ("outpatient", 1, 0, 0, Decimal(0))]
    assert rows(reports.claim_id_collisions(inpatient, outpatient, carrier)) == [
        ("k1", "P1", "C1", "inpatient, outpatient", 2)]


def test_ambiguous_crosswalk_prefers_exact_then_smallest(spark):
    gem = spark.createDataFrame(
        [("4019", "I15", "1", "0"), ("4019", "I11", "0", "0"), ("4019", "I10", "0", "0"), ("4019", "A00", "0", "1"),
         (" 25000 ", "e11", "1", "0")], "icd9_code string, icd10_code string, approximate string, no_map string"
    ).selectExpr("*", "'0' AS combination", "'0' AS scenario", "'0' AS choice_list")
    chosen = enrich.preferred_code_map(gem)
    assert sorted(rows(chosen.select("icd9_code", "icd10_code"))) == [("25000", "E11"), ("4019", "I10")]
    assert rows(reports.gem_ambiguity_report(gem, chosen)) == [("4019", 3, "I10", "I11, I15")]


def test_supplied_weights_and_cost_per_tier(spark):
    fact = spark.createDataFrame([("P1", "38"), ("P1", "38"), ("P1", "85"), ("P1", ""), ("P9", "38")],
                                 "beneficiary_id string, cms_hcc_v28 string").selectExpr("*", "true AS has_hcc_match")
    people = spark.createDataFrame([("P1", "2", "1", DAY(1930, 1, 1)), ("P2", "1", "1", DAY(1950, 1, 1))],
                                   "beneficiary_id string, sex_code string, race_code string, birth_date date")
    weights = spark.createDataFrame([("38", 0.5)], "hcc_category string, hcc_coefficient double")
    scores = marts.weighted_risk_scores(fact, people, weights, Params(as_of=DAY(2010, 6, 30)))
    # 0.5 for 38, 1.0 for 85, which has no weight, 0.10 for age 80 and 0.05 for sex 2.
    assert sorted(rows(scores.select("beneficiary_id", "total_hcc_score", "risk_tier", "top_hccs"))) == [
        ("P1", 1.65, "high", "38, 85"), ("P2", 0.0, "low", "")]
    costs = spark.createDataFrame([("P1", 3), ("P1", None), ("P9", 8)], "beneficiary_id string, allocated_claim_cost int")
    assert sorted(rows(marts.cost_by_risk_tier(scores, costs))) == [
        ("high", 1, 2, Decimal(3), 3.0), ("low", 1, 0, Decimal(0), 0.0)]


def test_recapture_gap_needs_diagnoses_in_the_next_year(spark):
    fact = spark.createDataFrame(
        [("P1", "a", DAY(2008, 1, 5), "38"), ("P1", "b", DAY(2008, 3, 5), "38"), ("P1", "c", DAY(2009, 2, 1), ""),
         ("P2", "d", DAY(2008, 1, 5), "38"),  # not seen in 2009
         ("P3", "e", DAY(2008, 1, 5), "38"), ("P3", "f", DAY(2009, 1, 5), "38"), ("P3", "g", None, "85")],
        "beneficiary_id string, claim_pk string, claim_from_date date, cms_hcc_v28 string")
    assert rows(analyses.hcc_recapture_gaps(fact)) == [("P1", 2009, "38", DAY(2008, 3, 5), 2)]


def test_lookups_keep_one_of_tied_rows(spark):
    codes = spark.createDataFrame([("A00", "b"), ("A00", "B"), ("A00", "b"), ("A01", "")], "ICD10_CODE string, DESCRIPTION string")
    assert sorted(rows(staging.dedup_icd10_codes(codes))) == [("A00", "B"), ("A01", "")]

    def raw(sources, *values):
        """Raw rows with the first named cells given; all others are ''."""
        names = [source for source, _ in sources]
        data = [tuple(cells.get(n, "") for n in names) for cells in values]
        return spark.createDataFrame(data, ", ".join(f"`{n}` string" for n in names))

    ccsr = raw(staging.CCSR_SOURCE_COLUMNS,
               {"ICD_10_CM_CODE": "'I10'", "ICD_10_CM_CODE_DESCRIPTION": "'x'", "CCSR_CATEGORY_1": "'CIR008'"},
               {"ICD_10_CM_CODE": "'I10'", "ICD_10_CM_CODE_DESCRIPTION": "'x'", "CCSR_CATEGORY_1": "'CIR007'"},
               {"ICD_10_CM_CODE": "''", "CCSR_CATEGORY_1": "'CIR001'"})
    assert rows(staging.stage_ccsr_map(ccsr).select("icd10_code", "ccsr_category_1")) == [("I10", "CIR007")]

    v28 = "CMS_HCC_MODEL_CATEGORY_V28"
    crosswalk = raw(staging.HCC_SOURCE_COLUMNS, {"DIAGNOSIS_CODE": "E11", "DESCRIPTION": "d", v28: "38"},
                    {"DIAGNOSIS_CODE": "E11", "DESCRIPTION": "d", v28: "37"}, {"DIAGNOSIS_CODE": "I10", v28: ""},
                    {"DIAGNOSIS_CODE": "Note: see below", v28: "99"})
    kept = staging.stage_hcc_map(crosswalk)
    assert sorted(rows(kept.select("icd10_code", "cms_hcc_v28"))) == [("E11", "37"), ("I10", "")]
    assert rows(staging.hcc_coefficients(kept)) == [("37", None)]
    assert rows(reports.hcc_conflict_report(crosswalk, kept)) == [("E11", 2, "37, 38", "37", True)]


def test_beneficiary_with_the_latest_dates_stays(spark):
    names = ("DESYNPUF_ID", "BENE_BIRTH_DT", "BENE_DEATH_DT", "BENE_SEX_IDENT_CD", "BENE_RACE_CD", "BENE_ESRD_IND")
    people = spark.createDataFrame(
        [("P1", "19300101", None, "1", "1", "0"), ("P1", "19300101", "20090101", "2", "1", "0"),
         ("P2", "19400101", "", "2", "1", "0"), ("P2", "19410101", "", "1", "1", "0"), ("P2", "19410101", "", "1", "1", "Y")],
        ", ".join(f"{n} string" for n in names))
    staged = staging.stage_beneficiaries(people).select("beneficiary_id", "birth_date", "sex_code", "esrd_indicator")
    assert sorted(rows(staged)) == [("P1", DAY(1930, 1, 1), "2", "0"), ("P2", DAY(1941, 1, 1), "1", "0")]
