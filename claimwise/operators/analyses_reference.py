"""DuckDB statements of the analyses, over views of the raw tables; tests compare results with them."""

from __future__ import annotations

from claimwise.operators.duckdb_reference import MODEL

CHRONIC_CONDITION_PREVALENCE_SQL = """
WITH flags AS (
  UNPIVOT (SELECT DESYNPUF_ID, SUMMARY_YEAR AS summary_year, coalesce(SP_STATE_CODE, '') AS state_code,
                  coalesce(BENE_COUNTY_CD, '') AS county_code,
                  COLUMNS('SP_[^S].*|SP_STRKETIA') IS NOT DISTINCT FROM '1' FROM beneficiary_years)
  ON COLUMNS('SP_.*') INTO NAME condition VALUE flag
)
SELECT summary_year, state_code, county_code, condition, count(DISTINCT DESYNPUF_ID) AS beneficiaries,
       count(DISTINCT DESYNPUF_ID) FILTER (flag) AS flagged,
       count(DISTINCT DESYNPUF_ID) FILTER (flag) / count(DISTINCT DESYNPUF_ID) AS prevalence
FROM flags GROUP BY ALL"""

CONDITION_COMORBIDITY_SQL = f"""{MODEL},
has AS (SELECT DISTINCT beneficiary_id, ccsr_category_1 AS category FROM int_claims_with_ccs
        WHERE trim(ccsr_category_1) <> ''),
singles AS (SELECT category, count(*) AS patients FROM has GROUP BY category),
pairs AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS beneficiaries_both
          FROM has x JOIN has y ON x.beneficiary_id = y.beneficiary_id AND x.category < y.category
          GROUP BY ALL)
SELECT category_a, category_b, beneficiaries_both, a.patients AS beneficiaries_a,
       b.patients AS beneficiaries_b,
       beneficiaries_both * (SELECT count(DISTINCT beneficiary_id) FROM has)
         / CAST(a.patients * b.patients AS DOUBLE) AS lift
FROM pairs JOIN singles a ON a.category = category_a JOIN singles b ON b.category = category_b"""

HCC_MODEL_TRANSITION_SQL = f"""{MODEL}
SELECT coalesce(f.cms_hcc_v24, '') AS v24_category, coalesce(f.cms_hcc_v28, '') AS v28_category,
       count(DISTINCT f.mapped_icd10_code) AS diagnosis_codes, count(*) AS diagnosis_rows,
       count(DISTINCT f.beneficiary_id) AS beneficiaries,
       CAST(sum(coalesce(c.allocated_claim_cost, 0)) AS DECIMAL(38,6)) AS total_allocated_cost
FROM int_claims_with_hcc f JOIN int_claim_cost_by_diagnosis c
  ON f.claim_pk = c.claim_pk AND f.claim_type = c.claim_type
     AND f.diagnosis_position = c.diagnosis_position
WHERE f.has_hcc_match GROUP BY 1, 2"""

HCC_RECAPTURE_GAPS_SQL = f"""{MODEL},
dated AS (SELECT beneficiary_id, year(claim_from_date) AS y, cms_hcc_v28 AS hcc, claim_from_date, claim_pk
          FROM int_claims_with_hcc WHERE claim_from_date IS NOT NULL)
SELECT beneficiary_id, CAST(y + 1 AS INTEGER) AS gap_year, hcc AS hcc_category,
       max(claim_from_date) AS last_coded_date, count(DISTINCT claim_pk) AS coded_claims
FROM dated d
WHERE hcc <> ''
  AND (beneficiary_id, y + 1) IN (SELECT (beneficiary_id, y) FROM dated)
  AND (beneficiary_id, y + 1, hcc) NOT IN (SELECT (beneficiary_id, y, hcc) FROM dated WHERE hcc <> '')
GROUP BY beneficiary_id, y, hcc"""

INPATIENT_READMISSIONS_SQL = f"""{MODEL},
returns AS (
  SELECT s.beneficiary_id, s.claim_id, s.claim_thru_date, min(o.claim_from_date) AS next_admission_date
  FROM stg_claims_inpatient s LEFT JOIN stg_claims_inpatient o
    ON s.beneficiary_id = o.beneficiary_id AND s.claim_id <> o.claim_id
       AND o.claim_from_date >= s.claim_thru_date
  GROUP BY ALL
)
SELECT *, CAST(next_admission_date - claim_thru_date AS INTEGER) AS days_to_next,
       coalesce(next_admission_date - claim_thru_date <= 30, false) AS is_readmitted
FROM returns"""

PROVIDER_COST_PROFILE_SQL = f"""{MODEL},
claims AS (
  SELECT claim_pk, 'inpatient' AS claim_type, beneficiary_id, 'institution' AS provider_kind,
         coalesce(PRVDR_NUM, '') AS provider_id FROM stg_claims_inpatient
  UNION ALL SELECT claim_pk, 'outpatient', beneficiary_id, 'institution', coalesce(PRVDR_NUM, '')
  FROM stg_claims_outpatient
  UNION ALL SELECT claim_pk, 'carrier', beneficiary_id, 'physician', coalesce(PRF_PHYSN_NPI_1, '')
  FROM stg_claims_carrier
)
SELECT provider_kind, provider_id, count(DISTINCT (k.claim_type, k.claim_pk)) AS claims,
       count(DISTINCT k.beneficiary_id) AS beneficiaries, count(c.claim_pk) AS diagnosis_rows,
       CAST(coalesce(sum(c.allocated_claim_cost), 0) AS DECIMAL(38,6)) AS total_allocated_cost,
       CAST(coalesce(count_if(h.is_high_cost), 0) AS BIGINT) AS high_cost_rows,
       CASE WHEN count(c.claim_pk) > 0 THEN count_if(h.is_high_cost) / count(c.claim_pk) END
         AS high_cost_share
FROM claims k
LEFT JOIN int_claim_cost_by_diagnosis c ON c.claim_pk = k.claim_pk AND c.claim_type = k.claim_type
LEFT JOIN mart_high_cost_conditions h
  ON h.diagnosis_code = coalesce(c.mapped_icd10_code, c.diagnosis_code)
GROUP BY provider_kind, provider_id"""

PARAMETER_IMPACT_SQL = f"""{MODEL},
tiers AS (
  SELECT risk_tier AS base_value,
         CASE WHEN component + adjustment < 2 THEN 'low' WHEN component + adjustment < 3 THEN 'medium'
              WHEN component + adjustment < 5 THEN 'high' ELSE 'very_high' END AS other_value
  FROM mart_patient_risk_scores JOIN scored USING (beneficiary_id)
),
flags AS (
  SELECT is_high_cost AS base_value, total_allocated_cost >= (
           SELECT quantile_cont(CAST(total_allocated_cost AS DOUBLE), 0.95) FROM mart_high_cost_conditions)
           AS other_value
  FROM mart_high_cost_conditions
)
SELECT 'risk_tier' AS subject, base_value, other_value, count(*) AS items FROM tiers GROUP BY ALL
UNION ALL
SELECT 'is_high_cost', CAST(base_value AS VARCHAR), CAST(other_value AS VARCHAR), count(*)
FROM flags GROUP BY ALL"""
