"""DuckDB statements of lines, histories and payments, over views of the raw tables; tests compare results with them."""

from __future__ import annotations

from claimwise.operators.duckdb_reference import MODEL

_LINES = f"""{MODEL},
ranked AS (
  SELECT DESYNPUF_ID, CLM_ID, coalesce(HCPCS_CD, '') AS service, coalesce(LINE_ICD9_DGNS_CD, '') AS diagnosis,
         try_cast(LINE_NCH_PMT_AMT AS DECIMAL(38,10)) AS amount,
         row_number() OVER (PARTITION BY DESYNPUF_ID, CLM_ID, LINE_NUM
                            ORDER BY try_cast(LINE_NCH_PMT_AMT AS DECIMAL(38,10)) DESC NULLS LAST,
                                     coalesce(HCPCS_CD, '') DESC, coalesce(LINE_ICD9_DGNS_CD, '') DESC) AS place
  FROM carrier_lines
),
lines AS (
  SELECT beneficiary_id, claim_id, HCPCS_CD_1 AS service, LINE_ICD9_DGNS_CD_1 AS diagnosis,
         coalesce(round(try_cast(LINE_NCH_PMT_AMT_1 AS DECIMAL(38,10)), 2), 0) AS paid FROM stg_claims_carrier
  UNION ALL
  SELECT beneficiary_id, claim_id, service, diagnosis, coalesce(round(amount, 2), 0)
  FROM ranked JOIN stg_claims_carrier ON beneficiary_id = ranked.DESYNPUF_ID AND claim_id = ranked.CLM_ID
  WHERE place = 1
)"""

PROCEDURE_COST_SQL = f"""{_LINES}
SELECT upper(trim(service)) AS procedure_code, coalesce(c.ccsr_category_1, 'UNMAPPED') AS ccsr_category,
       count(*) AS claim_lines, count(DISTINCT beneficiary_id) AS beneficiaries,
       CAST(sum(paid) AS DECIMAL(38,2)) AS total_paid
FROM lines LEFT JOIN int_icd9_to_icd10_map m
       ON m.icd9_code = regexp_replace(upper(trim(diagnosis)), '[^A-Z0-9]', '', 'g')
     LEFT JOIN stg_ccs_mappings c ON c.icd10_code = m.icd10_code
GROUP BY 1, 2"""

CARE_DURING_STAY_SQL = f"""{_LINES},
care AS (
  SELECT s.beneficiary_id, s.claim_id, p.claim_id AS physician_claim, p.PRF_PHYSN_NPI_1 AS physician
  FROM stg_claims_carrier p JOIN stg_claims_inpatient s
    ON s.beneficiary_id = p.beneficiary_id AND p.claim_from_date >= s.claim_from_date
       AND p.claim_from_date <= greatest(s.claim_from_date, coalesce(s.claim_thru_date, s.claim_from_date))
  QUALIFY row_number() OVER (PARTITION BY p.beneficiary_id, p.claim_id
                             ORDER BY s.claim_from_date DESC, s.claim_id) = 1
),
paid AS (SELECT beneficiary_id, claim_id, sum(paid) AS paid FROM lines GROUP BY ALL)
SELECT s.beneficiary_id, s.claim_id, s.claim_from_date, s.claim_thru_date,
       coalesce(any_value(s.claim_payment_amount), 0) AS stay_paid,
       count(c.physician_claim) AS physician_claims,
       count(DISTINCT c.physician) FILTER (c.physician <> '') AS physicians,
       CAST(coalesce(sum(paid.paid), 0) AS DECIMAL(38,2)) AS physician_paid
FROM stg_claims_inpatient s LEFT JOIN care c ON s.beneficiary_id = c.beneficiary_id AND s.claim_id = c.claim_id
     LEFT JOIN paid ON paid.beneficiary_id = c.beneficiary_id AND paid.claim_id = c.physician_claim
GROUP BY 1, 2, 3, 4"""

CARE_EPISODES_SQL = f"""{MODEL},
claims AS (
  SELECT 'i' AS kind, beneficiary_id, claim_id, claim_from_date AS a, claim_thru_date AS z, claim_payment_amount AS paid
  FROM stg_claims_inpatient
  UNION ALL SELECT 'o', beneficiary_id, claim_id, claim_from_date, claim_thru_date, claim_payment_amount
  FROM stg_claims_outpatient
  UNION ALL SELECT 'c', beneficiary_id, claim_id, claim_from_date, claim_thru_date, 0 FROM stg_claims_carrier
),
covered AS (SELECT kind, beneficiary_id, a, greatest(a, coalesce(z, a)) AS z, coalesce(paid, 0) AS paid,
                   row_number() OVER (PARTITION BY beneficiary_id ORDER BY a, kind, claim_id) AS place
            FROM claims WHERE a IS NOT NULL),
ends AS (SELECT *, max(z) OVER (PARTITION BY beneficiary_id ORDER BY place
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM covered),
numbered AS (SELECT *, count(*) FILTER (before IS NULL OR a - before > 7)
                         OVER (PARTITION BY beneficiary_id ORDER BY place) AS episode FROM ends)
SELECT beneficiary_id, min(a) AS episode_start, max(z) AS episode_end,
       CAST(max(z) - min(a) + 1 AS INTEGER) AS length_days,
       count(*) FILTER (kind = 'i') AS inpatient_claims, count(*) FILTER (kind = 'o') AS outpatient_claims,
       count(*) FILTER (kind = 'c') AS carrier_claims, CAST(sum(paid) AS DECIMAL(38,0)) AS total_paid
FROM numbered GROUP BY beneficiary_id, episode"""

BENEFICIARY_HISTORY_SQL = """
WITH flags AS (
  UNPIVOT (SELECT DESYNPUF_ID, SUMMARY_YEAR, coalesce(SP_STATE_CODE, '') AS state, coalesce(BENE_COUNTY_CD, '') AS county,
                  COLUMNS('SP_[^S].*|SP_STRKETIA') IS NOT DISTINCT FROM '1'
           FROM beneficiary_years WHERE regexp_full_match(SUMMARY_YEAR, '[0-9]{4}'))
  ON COLUMNS('SP_.*') INTO NAME condition VALUE flag
),
yearly AS (
  SELECT DESYNPUF_ID AS id, CAST(SUMMARY_YEAR AS INTEGER) AS y, max({'s': state, 'c': county}) AS area,
         coalesce(string_agg(DISTINCT condition, ', ' ORDER BY condition) FILTER (flag), '') AS conditions
  FROM flags GROUP BY 1, 2
),
numbered AS (
  SELECT *, y - row_number() OVER (PARTITION BY id, area, conditions ORDER BY y) AS run FROM yearly
)
SELECT id AS beneficiary_id, min(y) AS first_year, max(y) AS last_year, area.s AS state_code, area.c AS county_code,
       conditions, max(y) = (SELECT max(y) FROM yearly) AS is_current
FROM numbered GROUP BY id, run, area, conditions"""

READMISSION_CURVE_SQL = f"""{MODEL},
stays AS (
  SELECT s.beneficiary_id, s.claim_id, s.claim_thru_date AS z,
         (SELECT max(claim_from_date) FROM stg_claims_inpatient) AS latest,
         min(n.claim_from_date) - s.claim_thru_date AS returned
  FROM stg_claims_inpatient s LEFT JOIN stg_claims_inpatient n
    ON n.beneficiary_id = s.beneficiary_id AND n.claim_id <> s.claim_id AND n.claim_from_date >= s.claim_thru_date
  WHERE s.claim_thru_date IS NOT NULL GROUP BY s.beneficiary_id, s.claim_id, s.claim_thru_date
),
timed AS (
  SELECT coalesce(d.ccsr_category_1, 'UNMAPPED') AS category, returned,
         coalesce(returned, greatest(latest - z, 0)) AS day
  FROM stays s LEFT JOIN int_claims_with_ccs d
    ON d.beneficiary_id = s.beneficiary_id AND d.claim_id = s.claim_id AND d.claim_type = 'inpatient'
       AND d.diagnosis_position = 'ICD9_DGNS_CD_1'
),
days AS (SELECT category, day, count(*) AS readmitted FROM timed WHERE returned IS NOT NULL GROUP BY ALL),
risk AS (SELECT d.category, d.day, d.readmitted, count(*) AS at_risk
       FROM days d JOIN timed t ON t.category = d.category AND t.day >= d.day GROUP BY ALL)
SELECT a.category AS ccsr_category, CAST(a.day AS INTEGER) AS day, a.at_risk, a.readmitted,
       product(1 - b.readmitted / b.at_risk) AS share_left
FROM risk a JOIN risk b ON b.category = a.category AND b.day <= a.day GROUP BY ALL"""

PAYMENT_OUTLIERS_SQL = f"""{MODEL},
stays AS (
  SELECT beneficiary_id, claim_id, CLM_DRG_CD AS drg_code, claim_payment_amount,
         count(*) OVER (PARTITION BY CLM_DRG_CD) AS peer_claims,
         median(CAST(claim_payment_amount AS DOUBLE)) OVER (PARTITION BY CLM_DRG_CD) AS peer_median
  FROM stg_claims_inpatient WHERE claim_payment_amount IS NOT NULL
),
spread AS (SELECT *, median(abs(claim_payment_amount - peer_median)) OVER (PARTITION BY drg_code) AS peer_spread FROM stays)
SELECT *, abs(claim_payment_amount - peer_median) > 5 * peer_spread AS is_outlier FROM spread"""
