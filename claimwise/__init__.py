"""Healthcare claims analytics on Spark.

Raw beneficiary, claim and code-mapping tables are cleaned and
de-duplicated, each diagnosis is translated from ICD-9 to ICD-10 and mapped
to clinical (CCSR) and risk (HCC) categories, and the resulting diagnosis
fact feeds patient risk scores, demographic cohorts, cost rankings, category
summaries and flags for possibly under-coded claims, with reports and data
tests. Every step is a function over Spark DataFrames.
"""

from claimwise.config import Params

__all__ = ["Params"]
