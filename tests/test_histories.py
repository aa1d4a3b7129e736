"""Lines, histories and payments: rows worked out by hand, and whole tables against statements."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimwise import jobs
from claimwise.operators import histories, histories_reference as ref, lines, payments
from tests.compare import compare, duckdb_over

PAIRS = {
    "procedure_cost": ref.PROCEDURE_COST_SQL,
    "care_during_stay": ref.CARE_DURING_STAY_SQL,
    "care_episodes": ref.CARE_EPISODES_SQL,
    "beneficiary_history": ref.BENEFICIARY_HISTORY_SQL,
    "readmission_curve": ref.READMISSION_CURVE_SQL,
    "payment_outliers": ref.PAYMENT_OUTLIERS_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_job_matches_statement(spark, data_dir, name, size):
    folder = f"{data_dir}/{size}"
    assert compare(getattr(jobs, name)(spark, folder), duckdb_over(folder), PAIRS[name]) == []


def day(n):
    return None if n is None else datetime.date(2009, 1, 1) + datetime.timedelta(n)


CLAIMS = ("beneficiary_id string, claim_id string, claim_from_date date, claim_thru_date date, "
          "claim_payment_amount decimal(38,0)")


def claims(spark, rows):
    """Made-up claims: (patient, claim, first day, last day, payment)."""
    return spark.createDataFrame([(p, c, day(a), day(z), None if paid is None else paid)
                                  for p, c, a, z, paid in rows],
                                 CLAIMS.replace("decimal(38,0)", "long")).withColumn(
        "claim_payment_amount", F.col("claim_payment_amount").cast("decimal(38,0)"))


def test_nested_and_touching_claims_are_one_episode(spark):
    inpatient = claims(spark, [("A", "1", 0, 30, 100), ("A", "2", 5, 6, None), ("B", "1", 0, None, 7), ("B", "2", 9, 1, 1)])
    outpatient = claims(spark, [("A", "3", 37, 37, 5), ("A", "4", 45, 46, 1), ("C", "1", None, 3, 9)])
    carrier = claims(spark, [("A", "5", 38, 38, 0), ("B", "3", 7, 7, 0)]).drop("claim_payment_amount")
    found = {tuple(r) for r in histories.care_episodes(inpatient, outpatient, carrier).collect()}
    # A: day 37 is 7 days after day 30; day 45 is 7 days after day 38. B: day 7 joins day 0, day 9 joins day 7.
    assert found == {("A", day(0), day(46), 47, 2, 2, 1, 106), ("B", day(0), day(9), 10, 2, 0, 1, 8)}
    apart = histories.care_episodes(inpatient, outpatient, carrier, gap_days=6)
    assert {(r.beneficiary_id, r.episode_start) for r in apart.collect()} == {
        ("A", day(0)), ("A", day(37)), ("A", day(45)), ("B", day(0)), ("B", day(7))}


def test_physician_claims_belong_to_the_stay_that_began_last(spark):
    stays = claims(spark, [("A", "long", 0, 40, 10), ("A", "b", 10, 12, None), ("A", "a", 10, 12, 3), ("A", "open", 60, None, 1),
                           ("A", "undated", None, 90, 1), ("B", "none", 1, 2, 5)])
    carrier = spark.createDataFrame([("A", str(n), day(n), npi) for n, npi in [
        (0, "X"), (9, ""), (10, "X"), (12, "Y"), (13, "Y"), (40, None), (41, "Z"), (60, "Z"), (61, "Z"), (90, "Z")]],
        "beneficiary_id string, claim_id string, claim_from_date date, PRF_PHYSN_NPI_1 string")
    own = carrier.select("beneficiary_id", "claim_id", F.lit(2).cast("decimal(38,2)").alias("line_paid"))
    found = {r.claim_id: (r.physician_claims, r.physicians, float(r.physician_paid))
             for r in lines.care_during_stay(stays, carrier, own.unionAll(own)).collect()}
    assert found == {"long": (4, 2, 16.0), "a": (2, 2, 8.0), "b": (0, 0, 0.0), "open": (1, 1, 4.0),
                     "undated": (0, 0, 0.0), "none": (0, 0, 0.0)}


def test_restated_lines_count_once(spark):
    rows = [("A", "1", "2", "x", "5.005", "d"), ("A", "1", "2", "y", "5.005", "d"), ("A", "1", "2", "z", "N/A", "d"),
            ("A", "1", "3", None, "", None), ("A", "gone", "2", "x", "1", "d")]
    further = lines.current_lines(spark.createDataFrame(
        rows, "DESYNPUF_ID string, CLM_ID string, LINE_NUM string, HCPCS_CD string, LINE_NCH_PMT_AMT string, "
              "LINE_ICD9_DGNS_CD string"))
    carrier = spark.createDataFrame([("A", "1", "first", "-0.005", ""), ("B", "2", "", "", "")],
                                    "beneficiary_id string, claim_id string, HCPCS_CD_1 string, "
                                    "LINE_NCH_PMT_AMT_1 string, LINE_ICD9_DGNS_CD_1 string")
    found = {(r.claim_id, r.LINE_NUM): (r.service_code, str(r.line_paid)) for r in lines.claim_lines(carrier, further).collect()}
    assert found == {("1", "1"): ("first", "-0.01"), ("1", "2"): ("y", "5.01"), ("1", "3"): ("", "0.00"), ("2", "1"): ("", "0.00")}
    assert [r.claim_id for r in lines.lines_without_claim(further, carrier).collect()] == ["gone"]


def test_outliers_on_both_sides(spark):
    paid = [("1", "x", n) for n in (100, 110, 90, 105, 95, 1000, -500)] + [("2", "y", 5)] + [("3", "z", n) for n in (7, 7, 7, 8)]
    stays = spark.createDataFrame([("P", f"{drg}-{i}", drg, n) for i, (drg, _, n) in enumerate(paid)] + [("P", "null", "1", None)],
                                  "beneficiary_id string, claim_id string, CLM_DRG_CD string, claim_payment_amount long")
    found = payments.payment_outliers(stays).collect()
    assert len(found) == len(paid)
    assert {r.claim_payment_amount for r in found if r.is_outlier} == {1000, -500, 8}
    assert {(r.drg_code, r.peer_claims, r.peer_median, r.peer_spread) for r in found} == {
        ("1", 7, 100.0, 10.0), ("2", 1, 5.0, 0.0), ("3", 4, 7.0, 0.0)}


def test_every_level_of_the_cube(spark, data_dir):
    costs = jobs.allocate_claim_cost(spark, f"{data_dir}/odd").collect()
    rows, money, patients = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in costs:
        own = (r.claim_type, r.ccsr_category_1 or "UNMAPPED", str(r.claim_from_date.year) if r.claim_from_date else "UNKNOWN")
        for count in range(4):
            for summed in combinations(range(3), count):
                key = tuple("ALL" if i in summed else value for i, value in enumerate(own))
                rows[key] += 1
                money[key] += r.allocated_claim_cost or 0
                patients[key].add(r.beneficiary_id)
    found = jobs.cost_cube(spark, f"{data_dir}/odd").collect()
    assert {tuple(r)[:3]: (r.diagnosis_rows, r.total_allocated_cost) for r in found} == {
        key: (n, money[key]) for key, n in rows.items()}
    for r in found:
        exact = len(patients[tuple(r)[:3]])
        assert abs(r.approx_beneficiaries - exact) <= (0.05 * exact if exact > 10 else 0)


def test_order_of_diagnoses(spark):
    # Made-up patients: "early" mostly comes before "late"; "one" and "two" come in any order.
    rows = [(f"P{i}", category, day(n)) for i in range(60) for category, n in [
        ("early", 0 if i % 10 else 9), ("late", 5), ("late", 7), ("early", 6),
        ("one", i % 2), ("two", 1 - i % 2), ("same", 3), ("equal", 3)]] + [("Q", "early", None), ("Q", " ", day(1))]
    table = spark.createDataFrame(rows, "beneficiary_id string, ccsr_category_1 string, claim_from_date date")
    found = {(r.category_a, r.category_b): r for r in histories.diagnosis_order(table).collect()}
    assert ("equal", "same") not in found
    dates = defaultdict(lambda: defaultdict(set))
    for patient, category, when in rows:
        if when and category.strip():
            dates[patient][category].add(when)
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for own in dates.values():
        for a, b in combinations(sorted(own), 2):
            if min(own[a]) != min(own[b]):
                p = len(own[a] - own[b]) / len(own[a] ^ own[b])
                for i, value in enumerate((1, min(own[a]) < min(own[b]), p, p * (1 - p))):
                    expected[a, b][i] += value
    assert found.keys() == expected.keys()
    tested = sum(variance >= 5 for *_, variance in expected.values())
    for pair, (patients, first, chance, variance) in expected.items():
        r = found[pair]
        assert (r.patients, r.a_first) == (patients, first)
        assert (r.expected_a_first, r.variance) == (pytest.approx(chance), pytest.approx(variance))
        probability = math.erfc(abs(first - chance) / math.sqrt(2 * variance)) if variance else 1
        assert r.is_significant == (variance >= 5 and probability * tested <= 0.05)
    assert found["early", "late"].is_significant
    assert not found["one", "two"].is_significant


def test_history_ends_with_a_missing_year(spark):
    columns = ["DESYNPUF_ID", "SUMMARY_YEAR", "SP_STATE_CODE", "BENE_COUNTY_CD", *histories.CHRONIC_CONDITIONS]
    def row(patient, year, county, *has):
        return (patient, year, "01", county, *["1" if c in has else "2" for c in histories.CHRONIC_CONDITIONS])
    rows = [row("A", "2006", "5"), row("A", "2008", "5"), row("A", "2009", "5"), row("A", "2009", None, "SP_CHF"),
            row("A", "2010", "5", "SP_CHF"), row("A", "2011", "5"), row("A", "soon", "9"), row("B", "2010", "7")]
    years = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = {tuple(r) for r in histories.beneficiary_history(years).collect()}
    assert found == {("A", 2006, 2006, "01", "5", "", False), ("A", 2008, 2008, "01", "5", "", False),
                     ("A", 2009, 2010, "01", "5", "SP_CHF", False), ("A", 2011, 2011, "01", "5", "", True),
                     ("B", 2010, 2010, "01", "7", "", False)}
