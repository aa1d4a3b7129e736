"""Plain-SQL statements of what each job returns, for DuckDB over the raw tables.

Each ``*_SQL`` constant is a complete query over views named like the raw
tables (``beneficiary_summary``, ``claims_inpatient``, ...). They restate the
rules with window ranking, joins and grouping, independently of the Spark
operators, and the tests compare every job with its statement. ``as_of`` is
DuckDB's ``current_date``, the default of the Spark jobs.
"""

from __future__ import annotations

BENEFICIARY_COLUMNS = ("DESYNPUF_ID", "BENE_BIRTH_DT", "BENE_DEATH_DT", "BENE_SEX_IDENT_CD",
                       "BENE_RACE_CD", "BENE_ESRD_IND", "SP_STATE_CODE", "BENE_COUNTY_CD",
                       "BENE_HI_CVRAGE_TOT_MONS", "SP_DIABETES", "MEDREIMB_IP")
DX10 = tuple(f"ICD9_DGNS_CD_{i}" for i in range(1, 11))
DX8 = tuple(f"ICD9_DGNS_CD_{i}" for i in range(1, 9))
INPATIENT_COLUMNS = ("DESYNPUF_ID", "CLM_ID", "SEGMENT", "CLM_FROM_DT", "CLM_THRU_DT",
                     "PRVDR_NUM", "CLM_PMT_AMT", "ADMTNG_ICD9_DGNS_CD", "CLM_UTLZTN_DAY_CNT",
                     "CLM_DRG_CD") + DX10 + ("ICD9_PRCDR_CD_1", "HCPCS_CD_1")
OUTPATIENT_COLUMNS = ("DESYNPUF_ID", "CLM_ID", "SEGMENT", "CLM_FROM_DT", "CLM_THRU_DT",
                      "PRVDR_NUM", "CLM_PMT_AMT", "ADMTNG_ICD9_DGNS_CD") + DX10 + ("HCPCS_CD_1",)
CARRIER_COLUMNS = ("DESYNPUF_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT") + DX8 + (
    "HCPCS_CD_1", "PRF_PHYSN_NPI_1", "LINE_NCH_PMT_AMT_1", "LINE_ICD9_DGNS_CD_1")
CCSR_RAW = ("ICD_10_CM_CODE", "ICD_10_CM_CODE_DESCRIPTION", "DEFAULT_CCSR_CATEGORY_IP",
            "DEFAULT_CCSR_CATEGORY_DESCRIPTION_IP", "DEFAULT_CCSR_CATEGORY_OP",
            "DEFAULT_CCSR_CATEGORY_DESCRIPTION_OP") + tuple(
    c for n in range(1, 7) for c in (f"CCSR_CATEGORY_{n}", f"CCSR_CATEGORY_{n}_DESCRIPTION")
) + ("RATIONALE_FOR_DEFAULT_ASSIGNMENT",)
CCSR_NAMES = ("icd10_code", "icd10_description", "default_ccsr_category_ip",
              "default_ccsr_description_ip", "default_ccsr_category_op",
              "default_ccsr_description_op") + tuple(
    c for n in range(1, 7) for c in (f"ccsr_category_{n}", f"ccsr_category_{n}_description")
) + ("default_assignment_rationale",)
HCC_RAW = ("DIAGNOSIS_CODE", "DESCRIPTION", "CMS_HCC_ESRD_MODEL_CATEGORY_V21",
           "CMS_HCC_ESRD_MODEL_CATEGORY_V24", "CMS_HCC_MODEL_CATEGORY_V22",
           "CMS_HCC_MODEL_CATEGORY_V24", "CMS_HCC_MODEL_CATEGORY_V28",
           "RXHCC_MODEL_CATEGORY_V05", "RXHCC_MODEL_CATEGORY_V08")
HCC_NAMES = ("icd10_code", "icd10_description", "cms_hcc_esrd_v21", "cms_hcc_esrd_v24",
             "cms_hcc_v22", "cms_hcc_v24", "cms_hcc_v28", "rxhcc_v05", "rxhcc_v08")


def _blank(cols) -> str:
    return ", ".join(f"coalesce({c}, '') AS {c}" for c in cols)


def _rest(cols, taken) -> str:
    return ", ".join(c for c in cols if c not in taken)


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END")


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


def _rate(a: str, b: str, places: int) -> str:
    s = 10**places
    return (f"CASE WHEN {b} <> 0 THEN CAST((2 * CAST({a} AS HUGEINT) * {s} + {b}) // (2 * {b}) AS DOUBLE)"
            f" / {s}.0 END")


def _list(expr: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct(list({expr}))), ', '), '')"


def _claim_stage(table: str, cols, kind: str) -> str:
    segmented = kind != "carrier"
    order = ["CLM_THRU_DT DESC", "CLM_FROM_DT DESC"] + (["SEGMENT DESC"] if segmented else [])
    taken = {"DESYNPUF_ID", "CLM_ID", "CLM_THRU_DT", "CLM_FROM_DT", "SEGMENT"}
    order += [c for c in cols if c not in taken]
    key = "DESYNPUF_ID || '|' || CLM_ID" + (" || '|' || SEGMENT" if segmented else "")
    typed = [f"md5({key}) AS claim_pk", "DESYNPUF_ID AS beneficiary_id", "CLM_ID AS claim_id"]
    if segmented:
        typed.append("SEGMENT AS claim_segment")
    typed += [f"{_date('CLM_FROM_DT')} AS claim_from_date", f"{_date('CLM_THRU_DT')} AS claim_thru_date"]
    if segmented:
        typed.append("TRY_CAST(CLM_PMT_AMT AS DECIMAL(38,0)) AS claim_payment_amount")
    typed.append("ADMTNG_ICD9_DGNS_CD AS admitting_icd9_diagnosis_code" if kind == "inpatient"
                 else "ICD9_DGNS_CD_1 AS primary_icd9_diagnosis_code")
    return (f"SELECT {', '.join(typed)}, {', '.join(cols)} FROM (SELECT {_blank(cols)} FROM {table}) "
            f"QUALIFY row_number() OVER (PARTITION BY DESYNPUF_ID, CLM_ID ORDER BY {', '.join(order)}) = 1")


def _slots(stage: str, kind: str, slots) -> str:
    payment = "claim_payment_amount" if kind != "carrier" else "CAST(NULL AS DECIMAL(38,0))"
    return " UNION ALL ".join(
        f"SELECT claim_pk, beneficiary_id, claim_id, '{kind}' AS claim_type, claim_from_date, "
        f"claim_thru_date, {payment} AS claim_payment_amount, '{s}' AS diagnosis_position, "
        f"{s} AS raw_code FROM {stage}" for s in slots)


_BEN_ORDER = ", ".join(["BENE_DEATH_DT DESC", "BENE_BIRTH_DT DESC"]
                       + [c for c in BENEFICIARY_COLUMNS
                          if c not in ("DESYNPUF_ID", "BENE_DEATH_DT", "BENE_BIRTH_DT")])
_CCSR_UNQUOTED = ", ".join(
    f"regexp_replace({c}, '(?s)^''(.*)''$', '\\1') AS {c}" for c in CCSR_RAW)
_CCSR_ORDER = ", ".join(["ICD_10_CM_CODE_DESCRIPTION"] + list(CCSR_RAW[2:]))
_HCC_ORDER = ", ".join(["DESCRIPTION"] + list(HCC_RAW[2:]))
_SLOTS11 = ("ADMTNG_ICD9_DGNS_CD",) + DX10
_CCSR_ATTACHED = [c for c in CCSR_NAMES if c not in ("icd10_code", "icd10_description",
                                                     "default_assignment_rationale")]
_HCC_ATTACHED = list(HCC_NAMES[2:])
_HCC_ROW = "has_hcc_match AND coalesce(cms_hcc_v28, '') <> ''"

# Every model relation as a common table expression over the raw tables.
MODEL_CTES = f"""
WITH
stg_beneficiaries AS (
  SELECT md5(DESYNPUF_ID) AS beneficiary_pk, DESYNPUF_ID AS beneficiary_id,
         {_date('BENE_BIRTH_DT')} AS birth_date, {_date('BENE_DEATH_DT')} AS death_date,
         BENE_SEX_IDENT_CD AS sex_code, BENE_RACE_CD AS race_code, BENE_ESRD_IND AS esrd_indicator,
         {', '.join(BENEFICIARY_COLUMNS)}
  FROM (SELECT {_blank(BENEFICIARY_COLUMNS)} FROM beneficiary_summary)
  QUALIFY row_number() OVER (PARTITION BY DESYNPUF_ID ORDER BY {_BEN_ORDER}) = 1
),
stg_claims_inpatient AS ({_claim_stage('claims_inpatient', INPATIENT_COLUMNS, 'inpatient')}),
stg_claims_outpatient AS ({_claim_stage('claims_outpatient', OUTPATIENT_COLUMNS, 'outpatient')}),
stg_claims_carrier AS ({_claim_stage('claims_carrier', CARRIER_COLUMNS, 'carrier')}),
icd10_parsed AS (
  SELECT regexp_replace(substr(line, 1, 7), '^\\s+|\\s+$', '', 'g') AS ICD10_CODE,
         regexp_replace(substr(line, 8), '^\\s+|\\s+$', '', 'g') AS DESCRIPTION
  FROM icd10_code_lines WHERE length(line) >= 7
),
stg_icd10_codes AS (
  SELECT ICD10_CODE AS icd10_code, DESCRIPTION AS icd10_description FROM icd10_parsed
  WHERE ICD10_CODE <> ''
  QUALIFY row_number() OVER (PARTITION BY ICD10_CODE ORDER BY DESCRIPTION) = 1
),
stg_ccs_mappings AS (
  SELECT {', '.join(f'{r} AS {n}' for r, n in zip(CCSR_RAW, CCSR_NAMES))}
  FROM (SELECT {_CCSR_UNQUOTED} FROM ccsr_mappings) WHERE ICD_10_CM_CODE <> ''
  QUALIFY row_number() OVER (PARTITION BY ICD_10_CM_CODE ORDER BY {_CCSR_ORDER}) = 1
),
stg_hcc_mappings AS (
  SELECT {', '.join(f'{r} AS {n}' for r, n in zip(HCC_RAW, HCC_NAMES))}
  FROM (SELECT {_blank(HCC_RAW)} FROM hcc_crosswalk)
  WHERE regexp_full_match(DIAGNOSIS_CODE, '[A-Z0-9.]{{3,8}}')
  QUALIFY row_number() OVER (PARTITION BY DIAGNOSIS_CODE ORDER BY {_HCC_ORDER}) = 1
),
stg_hcc_coefficients AS (
  SELECT DISTINCT cms_hcc_v28 AS hcc_category, CAST(NULL AS DOUBLE) AS hcc_coefficient
  FROM stg_hcc_mappings WHERE cms_hcc_v28 <> ''
),
gem_clean AS (
  SELECT upper(trim(icd9_code)) AS icd9_code, upper(trim(icd10_code)) AS icd10_code,
         {_int('approximate')} AS approximate, {_int('no_map')} AS no_map,
         {_int('combination')} AS combination, {_int('scenario')} AS scenario,
         {_int('choice_list')} AS choice_list
  FROM gem_map
  WHERE coalesce(trim(icd9_code), '') <> '' AND coalesce(trim(icd10_code), '') <> ''
),
int_icd9_to_icd10_map AS (
  SELECT icd9_code, icd10_code, approximate, no_map, combination, scenario, choice_list,
         1 AS mapping_rank, true AS is_preferred_mapping
  FROM gem_clean WHERE no_map = 0
  QUALIFY row_number() OVER (PARTITION BY icd9_code ORDER BY approximate ASC NULLS LAST,
      combination ASC NULLS LAST, scenario ASC NULLS LAST, choice_list ASC NULLS LAST,
      icd10_code ASC NULLS LAST) = 1
),
slots AS (
  {_slots('stg_claims_inpatient', 'inpatient', _SLOTS11)}
  UNION ALL {_slots('stg_claims_outpatient', 'outpatient', _SLOTS11)}
  UNION ALL {_slots('stg_claims_carrier', 'carrier', DX8)}
),
int_claims_with_diagnoses AS (
  SELECT claim_pk, beneficiary_id, claim_id, claim_type, claim_from_date, claim_thru_date,
         claim_payment_amount, diagnosis_position, upper(trim(raw_code)) AS diagnosis_code,
         regexp_replace(upper(trim(raw_code)), '[^A-Z0-9]', '', 'g') AS icd9_code
  FROM slots WHERE coalesce(trim(raw_code), '') <> ''
),
int_translated AS (
  SELECT d.*, m.icd10_code AS mapped_icd10_code,
         m.approximate AS icd9_to_icd10_approximate, m.combination AS icd9_to_icd10_combination,
         m.scenario AS icd9_to_icd10_scenario, m.choice_list AS icd9_to_icd10_choice_list,
         m.icd9_code IS NOT NULL AS has_icd9_to_icd10_map
  FROM int_claims_with_diagnoses d LEFT JOIN int_icd9_to_icd10_map m ON d.icd9_code = m.icd9_code
),
int_claims_with_ccs AS (
  SELECT t.*, {', '.join('c.' + c for c in _CCSR_ATTACHED)},
         c.icd10_code IS NOT NULL AS has_ccsr_match
  FROM int_translated t LEFT JOIN stg_ccs_mappings c ON t.mapped_icd10_code = c.icd10_code
),
int_claims_with_hcc AS (
  SELECT t.*, {', '.join('h.' + c for c in _HCC_ATTACHED)},
         h.icd10_code IS NOT NULL AS has_hcc_match
  FROM int_claims_with_ccs t LEFT JOIN stg_hcc_mappings h ON t.mapped_icd10_code = h.icd10_code
),
int_claim_cost_by_diagnosis AS (
  SELECT claim_pk, claim_id, beneficiary_id, claim_type, claim_from_date, claim_thru_date,
         diagnosis_position, diagnosis_code, mapped_icd10_code, has_ccsr_match, has_hcc_match,
         ccsr_category_1, cms_hcc_v28, claim_payment_amount, n AS diagnosis_count_in_claim,
         CAST(CAST(sign(CAST(claim_payment_amount AS HUGEINT))
                   * ((abs(CAST(claim_payment_amount AS HUGEINT)) * 2000000 + n) // (2 * n))
                   AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(38,6)) AS DECIMAL(38,6))
           AS allocated_claim_cost
  FROM (SELECT *, count(*) OVER (PARTITION BY claim_pk) AS n FROM int_claims_with_hcc)
),
int_beneficiary_conditions AS (
  SELECT beneficiary_id, count(DISTINCT claim_pk) AS total_claims,
         count(*) AS total_diagnosis_rows,
         CAST(count_if(has_ccsr_match) AS BIGINT) AS matched_ccsr_rows,
         CAST(count_if(has_hcc_match) AS BIGINT) AS matched_hcc_rows,
         {_rate('count_if(has_ccsr_match)', 'count(*)', 6)} AS ccsr_match_rate,
         {_rate('count_if(has_hcc_match)', 'count(*)', 6)} AS hcc_match_rate,
         {_list('ccsr_category_1')} AS ccsr_categories,
         {_list('cms_hcc_v28')} AS hcc_categories
  FROM int_claims_with_hcc GROUP BY beneficiary_id
),
int_mapping_coverage_by_claim_type AS (
  SELECT claim_type, count(*) AS diagnosis_rows,
         CAST(count_if(has_icd9_to_icd10_map) AS BIGINT) AS mapped_to_icd10_rows,
         CAST(count_if(has_ccsr_match) AS BIGINT) AS ccsr_matched_rows,
         CAST(count_if(has_hcc_match) AS BIGINT) AS hcc_matched_rows,
         {_rate('count_if(has_icd9_to_icd10_map)', 'count(*)', 6)} AS icd9_to_icd10_map_rate,
         {_rate('count_if(has_ccsr_match)', 'count(*)', 6)} AS ccsr_match_rate,
         {_rate('count_if(has_hcc_match)', 'count(*)', 6)} AS hcc_match_rate
  FROM int_claims_with_hcc GROUP BY claim_type
),
hcc_freq AS (
  SELECT beneficiary_id, cms_hcc_v28 AS hcc, count(*) AS n
  FROM int_claims_with_hcc WHERE {_HCC_ROW} GROUP BY beneficiary_id, cms_hcc_v28
),
REPLACE_WEIGHTS
hcc_profile AS (
  SELECT f.beneficiary_id, count(*) AS unique_hcc_count,
         CAST(sum(coalesce(CAST(w.hcc_coefficient AS DECIMAL(38,10)), CAST(1.0 AS DECIMAL(38,10))))
              AS DECIMAL(38,10)) AS hcc_score,
         array_to_string(list(f.hcc ORDER BY f.n DESC, f.hcc)[1:3], ', ') AS top_hccs
  FROM hcc_freq f LEFT JOIN weights w ON f.hcc = w.hcc_category GROUP BY f.beneficiary_id
),
scored AS (
  SELECT b.beneficiary_id, b.sex_code, b.race_code, b.birth_date,
         CAST(year(current_date) - year(b.birth_date) AS INTEGER) AS age_years,
         coalesce(p.unique_hcc_count, 0) AS unique_hcc_count,
         coalesce(p.hcc_score, CAST(0 AS DECIMAL(38,10))) AS component,
         CAST(CASE WHEN year(current_date) - year(b.birth_date) >= 85 THEN 0.20
                   WHEN year(current_date) - year(b.birth_date) >= 75 THEN 0.10 ELSE 0.00 END
              + CASE WHEN b.sex_code = '2' THEN 0.05 ELSE 0.00 END AS DECIMAL(38,10)) AS adjustment,
         coalesce(p.top_hccs, '') AS top_hccs
  FROM stg_beneficiaries b LEFT JOIN hcc_profile p ON b.beneficiary_id = p.beneficiary_id
),
mart_patient_risk_scores AS (
  SELECT beneficiary_id, sex_code, race_code, birth_date, age_years,
         CAST(unique_hcc_count AS BIGINT) AS unique_hcc_count,
         CAST(component AS DOUBLE) AS hcc_component_score,
         CAST(adjustment AS DOUBLE) AS demographic_adjustment,
         CAST(component + adjustment AS DOUBLE) AS total_hcc_score,
         CASE WHEN component + adjustment < 0.5 THEN 'low'
              WHEN component + adjustment < 1.5 THEN 'medium'
              WHEN component + adjustment < 3.0 THEN 'high' ELSE 'very_high' END AS risk_tier,
         top_hccs
  FROM scored
),
mart_risk_tier_cohorts AS (
  SELECT md5(coalesce(risk_tier, '') || '|' || coalesce(sex_code, '') || '|'
             || coalesce(race_code, '') || '|' || coalesce(age_band, '')) AS cohort_id,
         risk_tier, sex_code, race_code, age_band, count(*) AS beneficiary_count,
         CAST(sum(CAST(total_hcc_score AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_total_hcc_score,
         min(total_hcc_score) AS min_total_hcc_score, max(total_hcc_score) AS max_total_hcc_score
  FROM (SELECT *, CASE WHEN age_years < 18 THEN '00-17' WHEN age_years < 35 THEN '18-34'
                       WHEN age_years < 50 THEN '35-49' WHEN age_years < 65 THEN '50-64'
                       WHEN age_years < 75 THEN '65-74' WHEN age_years < 85 THEN '75-84'
                       ELSE '85+' END AS age_band
        FROM mart_patient_risk_scores)
  GROUP BY risk_tier, sex_code, race_code, age_band
),
code_costs AS (
  SELECT coalesce(mapped_icd10_code, diagnosis_code) AS diagnosis_code, count(*) AS diagnosis_rows,
         count(DISTINCT beneficiary_id) AS beneficiaries, count(DISTINCT claim_pk) AS claims,
         CAST(sum(coalesce(allocated_claim_cost, 0)) AS DECIMAL(38,6)) AS total_allocated_cost
  FROM int_claim_cost_by_diagnosis GROUP BY 1
),
code_ranked AS (
  SELECT total_allocated_cost AS v, row_number() OVER (ORDER BY total_allocated_cost) - 1 AS i,
         count(*) OVER () AS n FROM code_costs
),
code_cutoff AS (
  SELECT min(v) + (max(h) - floor(max(h))) * (max(v) - min(v)) AS cutoff
  FROM (SELECT v, i, CAST(0.90 * (n - 1) AS DECIMAL(38,8)) AS h FROM code_ranked)
  WHERE i = floor(h) OR i = ceil(h)
),
mart_high_cost_conditions AS (
  SELECT diagnosis_code, diagnosis_rows, beneficiaries, claims, total_allocated_cost,
         CAST(total_allocated_cost AS DOUBLE) / diagnosis_rows AS avg_allocated_cost,
         CAST(cutoff AS DOUBLE) AS high_cost_cutoff,
         total_allocated_cost >= cutoff AS is_high_cost,
         dense_rank() OVER (ORDER BY total_allocated_cost DESC) AS cost_rank
  FROM code_costs CROSS JOIN code_cutoff
),
mart_diagnosis_category_summary AS (
  SELECT coalesce(ccsr_category_1, 'UNMAPPED') AS ccsr_category, count(*) AS diagnosis_rows,
         count(DISTINCT beneficiary_id) AS beneficiaries, count(DISTINCT claim_pk) AS claims,
         CAST(sum(coalesce(allocated_claim_cost, 0)) AS DECIMAL(38,6)) AS total_allocated_cost,
         CAST(sum(coalesce(allocated_claim_cost, 0)) AS DOUBLE) / count(*) AS avg_allocated_cost,
         CAST(count_if(has_ccsr_match) AS BIGINT) AS ccsr_mapped_rows,
         CAST(count_if(has_hcc_match) AS BIGINT) AS hcc_mapped_rows
  FROM int_claim_cost_by_diagnosis GROUP BY 1
),
claim_hccs AS (
  SELECT claim_pk, list_distinct(list(cms_hcc_v28)) AS hccs
  FROM int_claims_with_hcc WHERE {_HCC_ROW} GROUP BY claim_pk
),
patient_hccs AS (
  SELECT beneficiary_id, list_distinct(list(cms_hcc_v28)) AS hccs
  FROM int_claims_with_hcc WHERE {_HCC_ROW} GROUP BY beneficiary_id
),
claim_rollup AS (
  SELECT claim_pk, claim_type, min(claim_id) AS claim_id, min(beneficiary_id) AS beneficiary_id,
         min(claim_from_date) AS claim_from_date, max(claim_thru_date) AS claim_thru_date,
         count(*) AS diagnosis_rows, CAST(count_if(has_icd9_to_icd10_map) AS BIGINT) AS mapped_rows,
         CAST(count_if(has_hcc_match) AS BIGINT) AS hcc_matched_rows
  FROM int_claims_with_hcc GROUP BY claim_pk, claim_type
),
claim_missing AS (
  SELECT r.*, list_sort(list_filter(coalesce(p.hccs, []),
                                    lambda x: NOT list_contains(coalesce(c.hccs, []), x))) AS missing
  FROM claim_rollup r LEFT JOIN claim_hccs c ON r.claim_pk = c.claim_pk
  LEFT JOIN patient_hccs p ON r.beneficiary_id = p.beneficiary_id
),
mart_revenue_leakage_flags AS (
  SELECT claim_pk, claim_id, beneficiary_id, claim_type, claim_from_date, claim_thru_date,
         diagnosis_rows, mapped_rows, hcc_matched_rows,
         CAST(len(missing) AS BIGINT) AS missing_hcc_count,
         array_to_string(missing, ', ') AS missing_hcc_categories,
         mapped_rows > 0 AND hcc_matched_rows = 0 AND len(missing) > 0 AS is_potential_revenue_leakage,
         CASE WHEN mapped_rows = 0 THEN 'no_icd10_mapping'
              WHEN hcc_matched_rows > 0 THEN 'hcc_captured'
              WHEN len(missing) > 0 THEN 'missing_hcc_vs_history'
              ELSE 'review_needed' END AS leakage_reason
  FROM claim_missing
)
"""

_PLACEHOLDER_WEIGHTS = "weights AS (SELECT hcc_category, hcc_coefficient FROM stg_hcc_coefficients),"
_SUPPLIED_WEIGHTS = "weights AS (SELECT hcc_category, hcc_coefficient FROM hcc_weights),"

MODEL = MODEL_CTES.replace("REPLACE_WEIGHTS", _PLACEHOLDER_WEIGHTS)
WEIGHTED_MODEL = MODEL_CTES.replace("REPLACE_WEIGHTS", _SUPPLIED_WEIGHTS)


def _select(relation: str, model: str = MODEL) -> str:
    return f"{model} SELECT * FROM {relation}"


STAGE_BENEFICIARIES_SQL = _select("stg_beneficiaries")
STAGE_INPATIENT_CLAIMS_SQL = _select("stg_claims_inpatient")
STAGE_OUTPATIENT_CLAIMS_SQL = _select("stg_claims_outpatient")
STAGE_CARRIER_CLAIMS_SQL = _select("stg_claims_carrier")
STAGE_ICD10_CODES_SQL = _select("stg_icd10_codes")
STAGE_CCSR_MAP_SQL = _select("stg_ccs_mappings")
STAGE_HCC_MAP_SQL = _select("stg_hcc_mappings")
HCC_COEFFICIENTS_SQL = _select("stg_hcc_coefficients")
FIXED_WIDTH_CODES_SQL = f"{MODEL} SELECT * FROM icd10_parsed WHERE ICD10_CODE <> ''"
PREFERRED_CODE_MAP_SQL = _select("int_icd9_to_icd10_map")
CLAIM_DIAGNOSES_SQL = _select("int_claims_with_diagnoses")
TRANSLATED_DIAGNOSES_SQL = _select("int_translated")
DIAGNOSES_WITH_CCSR_SQL = _select("int_claims_with_ccs")
DIAGNOSIS_FACT_SQL = _select("int_claims_with_hcc")
ALLOCATED_CLAIM_COST_SQL = _select("int_claim_cost_by_diagnosis")
BENEFICIARY_CONDITIONS_SQL = _select("int_beneficiary_conditions")
MAPPING_COVERAGE_SQL = f"{MODEL} SELECT * FROM int_mapping_coverage_by_claim_type ORDER BY claim_type"
PATIENT_RISK_SCORES_SQL = _select("mart_patient_risk_scores")
WEIGHTED_RISK_SCORES_SQL = _select("mart_patient_risk_scores", WEIGHTED_MODEL)
RISK_TIER_COHORTS_SQL = _select("mart_risk_tier_cohorts")
HIGH_COST_CONDITIONS_SQL = _select("mart_high_cost_conditions")
DIAGNOSIS_CATEGORY_SUMMARY_SQL = _select("mart_diagnosis_category_summary")
REVENUE_LEAKAGE_FLAGS_SQL = _select("mart_revenue_leakage_flags")

COST_BY_RISK_TIER_SQL = f"""{MODEL},
per_patient AS (
  SELECT beneficiary_id, count(*) AS n, sum(coalesce(allocated_claim_cost, 0)) AS cost
  FROM int_claim_cost_by_diagnosis GROUP BY beneficiary_id
)
SELECT s.risk_tier, count(*) AS beneficiaries, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS diagnosis_rows,
       CAST(coalesce(sum(p.cost), 0) AS DECIMAL(38,6)) AS total_allocated_cost,
       CAST(coalesce(sum(p.cost), 0) AS DOUBLE) / count(*) AS avg_cost_per_beneficiary
FROM mart_patient_risk_scores s LEFT JOIN per_patient p ON s.beneficiary_id = p.beneficiary_id
GROUP BY s.risk_tier
"""

TOP_RISK_BENEFICIARIES_SQL = f"""{MODEL}
SELECT beneficiary_id, total_hcc_score, risk_tier, top_hccs FROM mart_patient_risk_scores
ORDER BY total_hcc_score DESC, beneficiary_id LIMIT 25"""

RISK_TIER_DISTRIBUTION_SQL = f"""{MODEL}
SELECT risk_tier, count(*) AS beneficiaries FROM mart_patient_risk_scores
GROUP BY risk_tier ORDER BY beneficiaries DESC, risk_tier"""

TOP_COST_DIAGNOSES_SQL = f"""{MODEL}
SELECT diagnosis_code, total_allocated_cost, beneficiaries, cost_rank FROM mart_high_cost_conditions
WHERE is_high_cost ORDER BY total_allocated_cost DESC, diagnosis_code LIMIT 50"""

TOP_SPEND_CATEGORIES_SQL = f"""{MODEL}
SELECT ccsr_category, total_allocated_cost, beneficiaries, claims
FROM mart_diagnosis_category_summary ORDER BY total_allocated_cost DESC, ccsr_category LIMIT 25"""

LEAKAGE_CANDIDATES_SQL = f"""{MODEL}
SELECT claim_id, beneficiary_id, leakage_reason, missing_hcc_count, missing_hcc_categories
FROM mart_revenue_leakage_flags WHERE is_potential_revenue_leakage
ORDER BY claim_pk, claim_type LIMIT 50"""

COVERAGE_REPORT_SQL = MAPPING_COVERAGE_SQL

TOP_RISK_COHORTS_SQL = f"""{MODEL}
SELECT risk_tier, age_band, sex_code, race_code, beneficiary_count, avg_total_hcc_score
FROM mart_risk_tier_cohorts ORDER BY avg_total_hcc_score DESC, cohort_id LIMIT 50"""

LEAKAGE_RATE_BY_CLAIM_TYPE_SQL = f"""{MODEL}
SELECT claim_type, count(*) AS claim_count,
       CAST(count_if(is_potential_revenue_leakage) AS BIGINT) AS leakage_claims,
       {_rate('count_if(is_potential_revenue_leakage)', 'count(*)', 4)} AS leakage_rate
FROM mart_revenue_leakage_flags GROUP BY claim_type ORDER BY leakage_rate DESC, claim_type"""

UNMAPPED_ICD9_CODES_SQL = f"""{MODEL},
per_claim AS (
  SELECT icd9_code, claim_pk, claim_type, count(*) AS n, min(beneficiary_id) AS beneficiary_id,
         max(claim_payment_amount) AS payment
  FROM int_translated WHERE NOT has_icd9_to_icd10_map GROUP BY icd9_code, claim_pk, claim_type
)
SELECT icd9_code, CAST(sum(n) AS BIGINT) AS diagnosis_rows, count(DISTINCT claim_pk) AS claims,
       count(DISTINCT beneficiary_id) AS beneficiaries,
       CAST(sum(coalesce(payment, 0)) AS DECIMAL(38,0)) AS total_payment
FROM per_claim GROUP BY icd9_code"""

_STACKED = """stacked AS (
  SELECT 'inpatient' AS claim_type, claim_pk, beneficiary_id, claim_id, claim_payment_amount FROM stg_claims_inpatient
  UNION ALL SELECT 'outpatient', claim_pk, beneficiary_id, claim_id, claim_payment_amount FROM stg_claims_outpatient
  UNION ALL SELECT 'carrier', claim_pk, beneficiary_id, claim_id, CAST(NULL AS DECIMAL(38,0)) FROM stg_claims_carrier
)"""

ORPHAN_CLAIM_DETAIL_SQL = f"""{MODEL}, {_STACKED},
flagged AS (
  SELECT s.*, b.beneficiary_id IS NULL AS orphan FROM stacked s
  LEFT JOIN (SELECT DISTINCT beneficiary_id FROM stg_beneficiaries) b ON s.beneficiary_id = b.beneficiary_id
),
types AS (SELECT * FROM (VALUES ('inpatient'), ('outpatient'), ('carrier')) t(claim_type)),
totals AS (
  SELECT claim_type, count(*) AS staged_claims, count_if(orphan) AS orphan_claims,
         count(DISTINCT CASE WHEN orphan THEN beneficiary_id END) AS orphan_patients,
         sum(CASE WHEN orphan THEN coalesce(claim_payment_amount, 0) ELSE 0 END) AS orphan_payment
  FROM flagged GROUP BY claim_type
)
SELECT t.claim_type, CAST(coalesce(staged_claims, 0) AS BIGINT) AS staged_claims,
       CAST(coalesce(orphan_claims, 0) AS BIGINT) AS orphan_claims,
       CAST(coalesce(orphan_patients, 0) AS BIGINT) AS orphan_patients,
       CAST(coalesce(orphan_payment, 0) AS DECIMAL(38,0)) AS orphan_payment
FROM types t LEFT JOIN totals USING (claim_type)"""


def _duplicates(table: str, cols, kind: str) -> str:
    stage = {"inpatient": "stg_claims_inpatient", "outpatient": "stg_claims_outpatient",
             "carrier": "stg_claims_carrier"}[kind]
    seg = "s.SEGMENT" if kind != "carrier" else "CAST(NULL AS VARCHAR)"
    return f"""SELECT '{kind}' AS claim_type, g.DESYNPUF_ID AS beneficiary_id, g.CLM_ID AS claim_id,
       g.raw_rows, g.distinct_rows, {seg} AS kept_segment, s.CLM_THRU_DT AS kept_thru_date
FROM (SELECT DESYNPUF_ID, CLM_ID, count(*) AS raw_rows,
             count(DISTINCT ({', '.join(cols)})) AS distinct_rows
      FROM (SELECT {_blank(cols)} FROM {table}) GROUP BY DESYNPUF_ID, CLM_ID HAVING count(*) >= 2) g
JOIN {stage} s ON s.DESYNPUF_ID = g.DESYNPUF_ID AND s.CLM_ID = g.CLM_ID"""


DUPLICATE_CLAIM_REPORT_SQL = f"""{MODEL}
{_duplicates('claims_inpatient', INPATIENT_COLUMNS, 'inpatient')}
UNION ALL {_duplicates('claims_outpatient', OUTPATIENT_COLUMNS, 'outpatient')}
UNION ALL {_duplicates('claims_carrier', CARRIER_COLUMNS, 'carrier')}"""

CLAIM_ID_COLLISIONS_SQL = f"""{MODEL}, {_STACKED}
SELECT claim_pk, min(beneficiary_id) AS beneficiary_id, min(claim_id) AS claim_id,
       array_to_string(list_sort(list_distinct(list(claim_type))), ', ') AS claim_types,
       CAST(count(DISTINCT claim_type) AS BIGINT) AS type_count
FROM stacked GROUP BY claim_pk HAVING count(DISTINCT claim_type) > 1"""

GEM_AMBIGUITY_REPORT_SQL = f"""{MODEL},
targets AS (
  SELECT icd9_code, list_distinct(list(icd10_code)) AS t FROM gem_clean WHERE no_map = 0
  GROUP BY icd9_code HAVING count(DISTINCT icd10_code) >= 2
)
SELECT g.icd9_code, CAST(len(g.t) AS BIGINT) AS candidate_count, m.icd10_code AS chosen_icd10_code,
       array_to_string(list_sort(list_filter(g.t, lambda x: x <> m.icd10_code)), ', ') AS rejected_icd10_codes
FROM targets g LEFT JOIN int_icd9_to_icd10_map m ON g.icd9_code = m.icd9_code"""

HCC_CONFLICT_REPORT_SQL = f"""{MODEL},
rows_ AS (
  SELECT coalesce(DIAGNOSIS_CODE, '') AS code, coalesce(CMS_HCC_MODEL_CATEGORY_V28, '') AS v28
  FROM hcc_crosswalk WHERE regexp_full_match(coalesce(DIAGNOSIS_CODE, ''), '[A-Z0-9.]{{3,8}}')
),
grouped AS (
  SELECT code, count(*) AS crosswalk_rows, list_sort(list_distinct(list(v28))) AS vals
  FROM rows_ GROUP BY code HAVING count(*) >= 2
)
SELECT g.code AS icd10_code, g.crosswalk_rows, array_to_string(g.vals, ', ') AS v28_values,
       h.cms_hcc_v28 AS kept_v28, len(g.vals) > 1 AS has_conflict
FROM grouped g LEFT JOIN stg_hcc_mappings h ON g.code = h.icd10_code"""

CHECK_NOT_NULL_SQL = f"{MODEL} SELECT beneficiary_id, birth_date FROM stg_beneficiaries WHERE birth_date IS NULL"

CHECK_UNIQUE_SQL = """SELECT CLM_ID, count(*) AS occurrences FROM claims_carrier
WHERE CLM_ID IS NOT NULL GROUP BY CLM_ID HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = f"""{MODEL}
SELECT risk_tier, count(*) AS occurrences FROM mart_patient_risk_scores
WHERE risk_tier IS NOT NULL AND risk_tier NOT IN ('low', 'medium', 'high') GROUP BY risk_tier"""

CHECK_MATCHES_REGEX_SQL = """SELECT DIAGNOSIS_CODE FROM hcc_crosswalk
WHERE DIAGNOSIS_CODE IS NOT NULL AND NOT regexp_full_match(DIAGNOSIS_CODE, '[A-Z0-9.]{3,8}')"""

CHECK_BETWEEN_SQL = f"""{MODEL}
SELECT claim_pk, claim_type, diagnosis_position, allocated_claim_cost
FROM int_claim_cost_by_diagnosis WHERE allocated_claim_cost < 0"""

CHECK_COST_RECONCILIATION_SQL = f"""{MODEL},
paid AS (
  SELECT CAST(coalesce(sum(claim_payment_amount), 0) AS DECIMAL(38,0)) AS raw_paid_amount FROM (
    SELECT claim_payment_amount FROM stg_claims_inpatient
    UNION ALL SELECT claim_payment_amount FROM stg_claims_outpatient)
),
alloc AS (
  SELECT CAST(coalesce(sum(allocated_claim_cost), 0) AS DECIMAL(38,6)) AS int_allocated_amount
  FROM int_claim_cost_by_diagnosis WHERE claim_type IN ('inpatient', 'outpatient')
),
cmp AS (
  SELECT raw_paid_amount, int_allocated_amount,
         CAST(abs(int_allocated_amount - raw_paid_amount) AS DECIMAL(38,6)) AS absolute_diff
  FROM paid CROSS JOIN alloc
)
SELECT raw_paid_amount, int_allocated_amount, absolute_diff,
       CASE WHEN raw_paid_amount = 0 THEN 0.0
            ELSE CAST(absolute_diff AS DOUBLE) / CAST(raw_paid_amount AS DOUBLE) END AS pct_diff
FROM cmp
WHERE (CASE WHEN raw_paid_amount = 0 THEN 0.0
            ELSE CAST(absolute_diff AS DOUBLE) / CAST(raw_paid_amount AS DOUBLE) END) > 0.05"""

CHECK_ORPHAN_BENEFICIARIES_SQL = f"""{MODEL}
SELECT DISTINCT beneficiary_id FROM int_claims_with_hcc f
WHERE NOT EXISTS (SELECT 1 FROM stg_beneficiaries b WHERE b.beneficiary_id = f.beneficiary_id)"""

CHECK_CLAIM_COUNT_SQL = f"""{MODEL},
counts AS (
  SELECT (SELECT count(DISTINCT claim_pk) FROM int_claims_with_diagnoses) AS intermediate_claim_count,
         (SELECT count(DISTINCT claim_pk) FROM (
            SELECT claim_pk FROM stg_claims_inpatient UNION ALL SELECT claim_pk FROM stg_claims_outpatient
            UNION ALL SELECT claim_pk FROM stg_claims_carrier)) AS staging_claim_count
)
SELECT * FROM counts WHERE intermediate_claim_count > staging_claim_count"""

CHECK_ALLOCATION_SUMS_SQL = f"""{MODEL},
sums AS (
  SELECT claim_pk, claim_type, min(claim_payment_amount) AS claim_payment_amount,
         CAST(sum(allocated_claim_cost) AS DECIMAL(38,6)) AS allocated_total, count(*) AS diagnosis_rows
  FROM int_claim_cost_by_diagnosis WHERE claim_payment_amount IS NOT NULL
  GROUP BY claim_pk, claim_type
)
SELECT * FROM sums
WHERE abs(allocated_total - claim_payment_amount) > diagnosis_rows * 0.0000005"""

_MART_ROW_COUNTS = """SELECT 'mart_patient_risk_scores' AS relation_name, count(*) AS row_count
FROM mart_patient_risk_scores
UNION ALL SELECT 'mart_risk_tier_cohorts', count(*) FROM mart_risk_tier_cohorts
UNION ALL SELECT 'mart_high_cost_conditions', count(*) FROM mart_high_cost_conditions
UNION ALL SELECT 'mart_diagnosis_category_summary', count(*) FROM mart_diagnosis_category_summary
UNION ALL SELECT 'mart_revenue_leakage_flags', count(*) FROM mart_revenue_leakage_flags"""

WAREHOUSE_MART_COUNTS_SQL = f"{MODEL} {_MART_ROW_COUNTS}"

_LAYERS = (
    ("staging", "view", ("stg_beneficiaries", "stg_claims_inpatient", "stg_claims_outpatient",
                         "stg_claims_carrier", "stg_icd10_codes", "stg_ccs_mappings",
                         "stg_hcc_mappings", "stg_hcc_coefficients")),
    ("intermediate", "view", ("int_icd9_to_icd10_map", "int_claims_with_diagnoses",
                              "int_claims_with_ccs", "int_claims_with_hcc",
                              "int_claim_cost_by_diagnosis", "int_beneficiary_conditions",
                              "int_mapping_coverage_by_claim_type")),
    ("marts", "table", ("mart_patient_risk_scores", "mart_risk_tier_cohorts",
                        "mart_high_cost_conditions", "mart_diagnosis_category_summary",
                        "mart_revenue_leakage_flags")),
)

PUBLISHED_LAYERS_SQL = MODEL + " " + "\nUNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count "
    f"FROM {name}" for layer, kind, names in _LAYERS for name in names)
