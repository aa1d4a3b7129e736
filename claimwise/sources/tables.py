"""The raw tables the pipeline starts from, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "beneficiary_summary",
    "beneficiary_years",
    "claims_inpatient",
    "claims_outpatient",
    "claims_carrier",
    "carrier_lines",
    "icd10_code_lines",
    "ccsr_mappings",
    "hcc_crosswalk",
    "gem_map",
    "hcc_weights",
)


@dataclass(frozen=True)
class RawTables:
    """Lazily read raw tables. Every cell except the weights is text.

    ``paths`` maps a table name to its Parquet location. ``landed`` marks
    tables written by ``land_raw_tables``: their code list is already parsed
    into code and description, and the category file already lost its outer
    quotes.
    """

    spark: SparkSession
    paths: dict
    landed: bool = False

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    @property
    def beneficiary_summary(self) -> DataFrame:
        return self.table("beneficiary_summary")

    @property
    def beneficiary_years(self) -> DataFrame:
        return self.table("beneficiary_years")

    @property
    def claims_inpatient(self) -> DataFrame:
        return self.table("claims_inpatient")

    @property
    def claims_outpatient(self) -> DataFrame:
        return self.table("claims_outpatient")

    @property
    def claims_carrier(self) -> DataFrame:
        return self.table("claims_carrier")

    @property
    def carrier_lines(self) -> DataFrame:
        return self.table("carrier_lines")

    @property
    def icd10_code_lines(self) -> DataFrame:
        return self.table("icd10_code_lines")

    @property
    def ccsr_mappings(self) -> DataFrame:
        return self.table("ccsr_mappings")

    @property
    def hcc_crosswalk(self) -> DataFrame:
        return self.table("hcc_crosswalk")

    @property
    def gem_map(self) -> DataFrame:
        return self.table("gem_map")

    @property
    def hcc_weights(self) -> DataFrame:
        return self.table("hcc_weights")


def read_tables(spark: SparkSession, folder: str) -> RawTables:
    """Raw tables stored as ``<folder>/<name>.parquet``."""
    root = folder.rstrip("/")
    return RawTables(spark, {name: f"{root}/{name}.parquet" for name in RAW_TABLES})
