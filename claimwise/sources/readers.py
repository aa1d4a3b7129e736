"""Readers for the source files, all parsed on executors.

Every reader returns all columns as text, with blank cells as '' (never
NULL), and upper-case identifier-style column names.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header clean-up: runs of white space, '/' or '-' become '_', then anything
# that is not a word character goes.
_SEPARATORS = re.compile(r"[\s/-]+")
_NON_WORD = re.compile(r"[^\w]")

GEM_COLUMNS = ("icd9_code", "icd10_code", "approximate", "no_map", "combination", "scenario",
               "choice_list")


def normalize_name(name: str) -> str:
    """Upper-case, strip, turn separator runs into '_', drop non-word characters."""
    return _NON_WORD.sub("", _SEPARATORS.sub("_", name.upper().strip()))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name``; rows are untouched."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def header_report(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Position, source name and normalised name of each header cell."""
    rows = [(i + 1, n, normalize_name(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, source_name string, normalized_name string")


def _blank_all(df: DataFrame) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def _one_record_per_line(spark: SparkSession, path: str) -> bool:
    """True when no quoted cell holds a line break, so a file can be cut at any line.

    A line with an odd number of quotes opens or closes such a cell. Lines of
    white space alone also say no, since the line-wise parser skips them.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    blank = (line != "") & (F.regexp_replace(line, r"\s", "") == "")
    return spark.read.text(path).where((quotes % 2 == 1) | blank).isEmpty()


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool | None = None,
                 encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV entirely as text.

    Quoted cells may hold commas, doubled quotes and line breaks. Blank cells
    become ''; the literal ``NA`` stays text. A byte-order mark does not
    survive header normalisation. Large files are split across tasks unless a
    quoted cell holds a line break; ``multi_line`` says so when it is known,
    which saves a pass over the text.
    """
    if multi_line is None:
        multi_line = encoding != "UTF-8" or not _one_record_per_line(spark, path)
    df = (spark.read.option("header", True).option("inferSchema", False)
               .option("multiLine", multi_line).option("quote", '"').option("escape", '"')
               .option("encoding", encoding).option("mode", "PERMISSIVE")
               .csv(path))
    return _blank_all(normalize_headers(df))


def _strip_edges(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_code_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Fixed-width code lines: characters 1-7 are the code, the rest the description.

    Lines under 7 characters and lines whose code is blank are dropped; both
    parts lose surrounding white space.
    """
    line = F.col(column)
    parsed = (lines.where(F.length(line) >= 7)
                   .select(_strip_edges(F.substring(line, 1, 7)).alias("ICD10_CODE"),
                           _strip_edges(F.expr(f"substring(`{column}`, 8)")).alias("DESCRIPTION")))
    return parsed.where(F.col("ICD10_CODE") != "")


def read_fixed_width_codes(spark: SparkSession, path: str) -> DataFrame:
    return parse_code_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def _lines_to_header(spark: SparkSession, path: str, skip_rows: int) -> tuple[int, list[str]]:
    """Records that Spark's parser sees before the header, and the header's cells.

    Reads lines until every quote of the header record is closed.
    """
    lines, wanted = spark.read.text(path), skip_rows + 64
    while True:
        read = [row.value for row in lines.limit(wanted).collect()]
        rest = read[skip_rows:]
        while rest and rest[0] == "":  # the parser passes over empty lines
            rest.pop(0)
        for n in range(1, len(rest) + 1):
            record = "\n".join(rest[:n])
            if record.count('"') % 2 == 0:
                return sum(line != "" for line in read[:skip_rows]), next(csv.reader([record]))
        if len(read) < wanted:
            raise ValueError(f"no header record after {skip_rows} lines in {path}")
        wanted *= 4


def read_preamble_csv(spark: SparkSession, path: str, skip_rows: int = 3) -> DataFrame:
    """Read a CSV whose header follows ``skip_rows`` metadata lines.

    Header cells may be quoted and hold line breaks. A column whose header
    cell is blank is kept as ``COLUMN_<position>``. Quoted line breaks make
    this a single task, which suits small lookup files.
    """
    before, header = _lines_to_header(spark, path, skip_rows)
    names = [normalize_name(cell) or f"COLUMN_{i}" for i, cell in enumerate(header, start=1)]
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    records = (spark.read.schema(schema).option("header", False).option("multiLine", True)
                    .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
                    .csv(path))
    return _blank_all(records.offset(before + 1).toDF(*names))


def strip_outer_quotes(df: DataFrame) -> DataFrame:
    """Remove one outer pair of single quotes from every value that has both; NULL stays NULL."""
    return df.select(*[
        F.regexp_replace(F.col(c), r"(?s)\A'(.*)'\z", "$1").alias(c)
        for c in df.columns
    ])


def read_quoted_token_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV whose values are wrapped in single quotes; one outer pair is removed."""
    return strip_outer_quotes(read_raw_csv(spark, path))


def read_gem_seed(spark: SparkSession, path: str) -> DataFrame:
    """The seven-column ICD-9 to ICD-10 crosswalk, values exactly as written."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in GEM_COLUMNS])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
                 .option("quote", '"').option("escape", '"').csv(path))
