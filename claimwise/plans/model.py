"""The model graph: every staging, intermediate and mart relation from the raw tables.

``ClaimsModel`` wires the operator functions together lazily; nothing runs
until a relation is written or collected. Each relation is built once per
model object, so a job that reads the diagnosis fact several times plans it
once. ``store_fact`` materialises the fact as Parquet in a shared folder,
which cuts the lineage and lets every mart read it instead of recomputing
the claim staging, unpivot and lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.config import DEFAULT, Params
from claimwise.operators import enrich, marts, quality, staging
from claimwise.plans.storage import COMPRESSION, stored_copy
from claimwise.sources.tables import RawTables


def at_once(store: Callable[[str], DataFrame], names: Sequence[str]) -> dict[str, DataFrame]:
    """Store independent relations side by side, so that one's last tasks leave no executor idle."""
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(store, names)))


class ClaimsModel:
    def __init__(self, raw: RawTables, params: Params = DEFAULT, fact: DataFrame | None = None):
        self.raw = raw
        self.params = params
        self._fact = fact

    @property
    def spark(self):
        return self.raw.spark

    # Staging
    @cached_property
    def beneficiaries(self) -> DataFrame:
        return staging.stage_beneficiaries(self.raw.beneficiary_summary)

    @cached_property
    def inpatient(self) -> DataFrame:
        return staging.stage_inpatient_claims(self.raw.claims_inpatient, self.params.payment_scale)

    @cached_property
    def outpatient(self) -> DataFrame:
        return staging.stage_outpatient_claims(self.raw.claims_outpatient,
                                               self.params.payment_scale)

    @cached_property
    def carrier(self) -> DataFrame:
        return staging.stage_carrier_claims(self.raw.claims_carrier)

    @cached_property
    def icd10_codes(self) -> DataFrame:
        if self.raw.landed:
            return staging.dedup_icd10_codes(self.raw.table("icd10_codes"))
        return staging.stage_icd10_codes(self.raw.icd10_code_lines)

    @cached_property
    def ccsr_map(self) -> DataFrame:
        return staging.stage_ccsr_map(self.raw.ccsr_mappings, quoted=not self.raw.landed)

    @cached_property
    def hcc_map(self) -> DataFrame:
        return staging.stage_hcc_map(self.raw.hcc_crosswalk)

    @cached_property
    def coefficients(self) -> DataFrame:
        return staging.hcc_coefficients(self.hcc_map)

    @cached_property
    def lookup_bounds(self) -> dict[str, int]:
        """Row counts of the raw lookup sources, in one small job.

        A staged lookup never has more rows than its source, so these counts
        prove the size bound that lets the lookups be broadcast.
        """
        def rows(df: DataFrame, name: str) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias(name))

        row = (rows(self.raw.gem_map, "gem")
               .crossJoin(rows(self.raw.ccsr_mappings, "ccsr"))
               .crossJoin(rows(self.raw.hcc_crosswalk, "hcc"))).first()
        return row.asDict()

    # Intermediate
    @cached_property
    def code_map(self) -> DataFrame:
        return enrich.preferred_code_map(self.raw.gem_map)

    @cached_property
    def diagnoses(self) -> DataFrame:
        return enrich.claim_diagnoses(self.inpatient, self.outpatient, self.carrier)

    @cached_property
    def translated(self) -> DataFrame:
        return enrich.translate_diagnoses(self.diagnoses, self.code_map, self.params,
                                          self.lookup_bounds["gem"])

    @cached_property
    def with_ccsr(self) -> DataFrame:
        return enrich.attach_ccsr(self.translated, self.ccsr_map, self.params,
                                  self.lookup_bounds["ccsr"])

    @cached_property
    def counted_fact(self) -> DataFrame:
        """The diagnosis fact with the number of rows per claim key, for splitting payments."""
        if self._fact is not None:
            return self._fact
        bounds = self.lookup_bounds
        counted = enrich.counted_diagnoses(self.inpatient, self.outpatient, self.carrier)
        translated = enrich.translate_diagnoses(counted, self.code_map, self.params, bounds["gem"])
        with_ccsr = enrich.attach_ccsr(translated, self.ccsr_map, self.params, bounds["ccsr"])
        return enrich.attach_hcc(with_ccsr, self.hcc_map, self.params, bounds["hcc"])

    @cached_property
    def fact(self) -> DataFrame:
        if self._fact is not None or "counted_fact" in self.__dict__:
            return self.counted_fact.drop(enrich.DIAGNOSIS_COUNT)
        return enrich.attach_hcc(self.with_ccsr, self.hcc_map, self.params, self.lookup_bounds["hcc"])

    STEPS_OF_FACT = ("diagnoses", "translated", "with_ccsr", "fact")
    DERIVED_FROM_FACT = ("costs", "conditions", "coverage", "scores", "cohorts", "high_cost",
                         "category_summary", "leakage")

    def store_fact(self, path: str) -> DataFrame:
        """Write the diagnosis fact once; its earlier steps and every later relation read the copy."""
        steps = {name: getattr(self, name).columns for name in self.STEPS_OF_FACT}
        self.counted_fact.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        stored = self.spark.read.parquet(path)
        self.__dict__["counted_fact"] = stored
        for name, columns in steps.items():
            self.__dict__[name] = stored.select(*columns)
        for name in self.DERIVED_FROM_FACT:
            self.__dict__.pop(name, None)
        return self.fact

    def store_staging(self, folder: str) -> None:
        """Write the staged patient and claim tables once; later relations read the copies.

        Whole-warehouse runs read each staged table many times (the fact,
        the data tests, the reports), so storing it once avoids repeating the
        de-duplication shuffle for every reader.
        """
        def store(name: str) -> DataFrame:
            path = f"{folder.rstrip('/')}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path, compression=COMPRESSION)
            return self.spark.read.parquet(path)

        self.__dict__.update(at_once(store, ("beneficiaries", "inpatient", "outpatient", "carrier")))
        for name in ("counted_fact",) + self.STEPS_OF_FACT + self.DERIVED_FROM_FACT:
            self.__dict__.pop(name, None)

    def store(self, folder: str) -> None:
        """Store the staged tables, then the diagnosis fact built from them."""
        self.store_staging(f"{folder.rstrip('/')}/staging")
        self.store_fact(f"{folder.rstrip('/')}/diagnosis_fact")

    def store_marts(self) -> None:
        """Store each mart once; later reads, such as several data tests, use the copies."""
        def store(name: str) -> DataFrame:
            return stored_copy(getattr(self, name), name.replace("_", "-"))

        self.__dict__.update(at_once(store, ("scores", "high_cost", "category_summary", "leakage")))
        self.__dict__["cohorts"] = store("cohorts")  # made from the stored scores

    @cached_property
    def costs(self) -> DataFrame:
        return enrich.allocate_claim_cost(self.counted_fact)

    @cached_property
    def conditions(self) -> DataFrame:
        return enrich.beneficiary_conditions(self.fact)

    @cached_property
    def coverage(self) -> DataFrame:
        return enrich.mapping_coverage(self.fact)

    # Marts
    @cached_property
    def scores(self) -> DataFrame:
        return marts.patient_risk_scores(self.fact, self.beneficiaries, self.coefficients,
                                         self.params, self.lookup_bounds["hcc"])

    def weighted_scores(self, weights: DataFrame) -> DataFrame:
        return marts.weighted_risk_scores(self.fact, self.beneficiaries, weights, self.params)

    @cached_property
    def cohorts(self) -> DataFrame:
        return marts.risk_tier_cohorts(self.scores)

    @cached_property
    def high_cost(self) -> DataFrame:
        return marts.high_cost_conditions(self.costs, self.params)

    @cached_property
    def category_summary(self) -> DataFrame:
        return marts.diagnosis_category_summary(self.costs)

    @cached_property
    def leakage(self) -> DataFrame:
        return marts.revenue_leakage_flags(self.fact, self.params)

    # Layers: published relation names and the attributes that hold them
    LAYERS = {
        "staging": {
            "stg_beneficiaries": "beneficiaries",
            "stg_claims_inpatient": "inpatient",
            "stg_claims_outpatient": "outpatient",
            "stg_claims_carrier": "carrier",
            "stg_icd10_codes": "icd10_codes",
            "stg_ccs_mappings": "ccsr_map",
            "stg_hcc_mappings": "hcc_map",
            "stg_hcc_coefficients": "coefficients",
        },
        "intermediate": {
            "int_icd9_to_icd10_map": "code_map",
            "int_claims_with_diagnoses": "diagnoses",
            "int_claims_with_ccs": "with_ccsr",
            "int_claims_with_hcc": "fact",
            "int_claim_cost_by_diagnosis": "costs",
            "int_beneficiary_conditions": "conditions",
            "int_mapping_coverage_by_claim_type": "coverage",
        },
        "marts": {
            "mart_patient_risk_scores": "scores",
            "mart_risk_tier_cohorts": "cohorts",
            "mart_high_cost_conditions": "high_cost",
            "mart_diagnosis_category_summary": "category_summary",
            "mart_revenue_leakage_flags": "leakage",
        },
    }

    def relations(self, layer: str) -> dict[str, DataFrame]:
        return {name: getattr(self, attribute) for name, attribute in self.LAYERS[layer].items()}

    def use_stored(self, layer: str) -> None:
        """Read the relations of ``layer`` from the catalog; call it before anything later is read."""
        for name, attribute in self.LAYERS[layer].items():
            self.__dict__[attribute] = self.spark.table(f"`{layer}`.`{name}`")

    def custom_tests(self) -> dict[str, DataFrame]:
        return {
            "test_cost_reconciliation_int_vs_raw":
                quality.check_cost_reconciliation(self.inpatient, self.outpatient, self.costs),
            "test_orphan_beneficiary_ids":
                quality.check_orphan_beneficiaries(self.fact, self.beneficiaries),
            "test_rowcount_claims_not_expanding_unexpectedly":
                quality.check_claim_count(self.inpatient, self.outpatient, self.carrier,
                                          self.diagnoses),
        }

    def quality_report(self, layer: str | None = None,
                       relations: dict[str, DataFrame] | None = None) -> DataFrame:
        rels = {"icd9_to_icd10_gem": self.raw.gem_map}
        if relations is not None:
            rels.update(relations)
        else:  # only the layers that are tested are built
            for name in self.LAYERS:
                if layer in (None, name):
                    rels.update(self.relations(name))
        custom = self.custom_tests() if layer in (None, "tests") else {}
        return quality.quality_report(rels, custom, layer)
