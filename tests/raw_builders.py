"""Small raw tables built by tests, written as Parquet so the jobs read them as usual."""

from __future__ import annotations

from claimwise.operators import duckdb_reference as cols
from claimwise.operators.analyses import CHRONIC_CONDITIONS
from claimwise.sources.tables import RAW_TABLES, RawTables

RAW_COLUMNS = {
    "beneficiary_summary": cols.BENEFICIARY_COLUMNS,
    "beneficiary_years": ("DESYNPUF_ID", "SUMMARY_YEAR", "SP_STATE_CODE", "BENE_COUNTY_CD")
                         + CHRONIC_CONDITIONS,
    "claims_inpatient": cols.INPATIENT_COLUMNS,
    "claims_outpatient": cols.OUTPATIENT_COLUMNS,
    "claims_carrier": cols.CARRIER_COLUMNS,
    "carrier_lines": ("DESYNPUF_ID", "CLM_ID", "LINE_NUM", "HCPCS_CD", "LINE_NCH_PMT_AMT",
                      "LINE_ICD9_DGNS_CD"),
    "icd10_code_lines": ("line",),
    "ccsr_mappings": cols.CCSR_RAW,
    "hcc_crosswalk": cols.HCC_RAW,
    "gem_map": ("icd9_code", "icd10_code", "approximate", "no_map", "combination", "scenario",
                "choice_list"),
}


def raw_rows(table: str, rows: list[dict]) -> list[tuple]:
    """Rows as tuples in table order; unlisted cells are ''."""
    return [tuple(r.get(c, "") for c in RAW_COLUMNS[table]) for r in rows]


def write_raw_tables(spark, folder, tables: dict[str, list[dict]], weights=None) -> RawTables:
    paths = {}
    for name in RAW_TABLES:
        path = f"{folder}/{name}.parquet"
        if name == "hcc_weights":
            schema = "hcc_category string, hcc_coefficient double"
            spark.createDataFrame(weights or [], schema).write.mode("overwrite").parquet(path)
        else:
            schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS[name])
            data = raw_rows(name, tables.get(name, []))
            spark.createDataFrame(data, schema).write.mode("overwrite").parquet(path)
        paths[name] = path
    return RawTables(spark, paths)
