"""Weekly claim counts from a stream: on-time, late and too-late rows, repeats and restarts.

Claims are made up for the test. 2008-01-07 is a Monday.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from claimwise.streaming import volumes
from claimwise.streaming.volumes import WeeklyClaims
from tests.raw_builders import RAW_COLUMNS, raw_rows

TABLES = {"inpatient": "claims_inpatient", "outpatient": "claims_outpatient", "carrier": "claims_carrier"}


def claims(spark, kind, *days):
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS[TABLES[kind]])
    return spark.createDataFrame(raw_rows(TABLES[kind], [dict(CLM_ID="C", CLM_FROM_DT=d) for d in days]), schema)


def batch(spark, *days):
    return claims(spark, "carrier", *days).withColumn("claim_type", F.lit("carrier"))


def found(counts):
    return {(r.claim_type, r.week_start and r.week_start.isoformat()): (r.claim_rows, r.too_late_rows)
            for r in counts.totals().collect()}


def test_week_stays_open_until_a_row_beyond_the_delay(spark, tmp_path):
    counts = WeeklyClaims(spark, str(tmp_path))
    counts.process(batch(spark, "20080107", "20080113", "", "20081399"), 0)
    counts.process(batch(spark, "20080210"), 1)  # 28 days after Sunday the 13th: not yet
    counts.process(batch(spark, "20080108", "20080211"), 2)  # on time, and the row that closes the week
    assert found(counts)["carrier", "2008-01-07"] == (3, 0)
    assert "2008-01-07" not in {str(r.week_start) for r in counts._open(2).collect()}
    counts.process(batch(spark, "20080109", "20080101", ""), 3)
    assert found(counts) == {("carrier", None): (3, 0), ("carrier", "2007-12-31"): (1, 1),
                             ("carrier", "2008-01-07"): (4, 1), ("carrier", "2008-02-04"): (1, 0),
                             ("carrier", "2008-02-11"): (1, 0)}
    assert {r.CLM_FROM_DT for r in counts.late_rows().collect()} == {"20080109", "20080101"}


@pytest.mark.parametrize("stopped_at", ["late", "counted", "closed", "open"])
def test_stopped_batch_is_repeated_without_double_counts(spark, tmp_path, monkeypatch, stopped_at):
    counts = WeeklyClaims(spark, str(tmp_path))
    counts.process(batch(spark, "20080107", "20080401"), 0)
    before = found(counts)

    def stop(rows, path, name, write=volumes.write_batch):
        if path.endswith(stopped_at):
            raise InterruptedError(path)
        return write(rows, path, name)

    with monkeypatch.context() as patched:
        patched.setattr(volumes, "write_batch", stop)
        with pytest.raises(InterruptedError):
            counts.process(batch(spark, "20080108", "20080402", "20080601"), 1)
    assert found(counts) == before
    for _ in range(2):
        counts.process(batch(spark, "20080108", "20080402", "20080601"), 1)
        assert found(counts) == {("carrier", "2008-01-07"): (2, 1), ("carrier", "2008-03-31"): (2, 0),
                                 ("carrier", "2008-05-26"): (1, 0)}


def test_stream_resumes_where_it_stopped(spark, tmp_path):
    schemas = {kind: claims(spark, kind) for kind in TABLES}
    sources = {kind: str(tmp_path / "incoming" / kind) for kind in TABLES}
    counts = WeeklyClaims(spark, str(tmp_path / "state"))
    start = datetime.date(2008, 1, 7)
    for part in range(2):
        for kind in TABLES:
            day = (start + datetime.timedelta(weeks=part)).strftime("%Y%m%d")
            claims(spark, kind, day, "20080107").coalesce(1).write.parquet(f"{sources[kind]}/part-{part}")
        counts.run(sources, schemas, str(tmp_path / "checkpoint"))
        counts.run(sources, schemas, str(tmp_path / "checkpoint"))  # nothing new
    assert found(counts) == {(kind, week): (rows, 0) for kind in TABLES
                             for week, rows in (("2008-01-07", 3), ("2008-01-14", 1))}


def test_files_that_wait_together_are_one_batch(spark, tmp_path):
    schemas = {kind: claims(spark, kind) for kind in TABLES}
    sources = {kind: str(tmp_path / "incoming" / kind) for kind in TABLES}
    for kind in TABLES:
        claims(spark, kind, "20080107", "20080108", "20080109").repartition(3).write.parquet(f"{sources[kind]}/part")
    assert len(list((tmp_path / "incoming").rglob("*.parquet"))) > len(TABLES)
    counts = WeeklyClaims(spark, str(tmp_path / "state"))
    counts.run(sources, schemas, str(tmp_path / "checkpoint"))
    assert [path.name for path in (tmp_path / "state" / "open").iterdir()] == ["_batch=0"]
    assert found(counts) == {(kind, "2008-01-07"): (3, 0) for kind in TABLES}


def test_no_claims_give_no_rows(spark, tmp_path):
    counts = WeeklyClaims(spark, str(tmp_path))
    counts.process(batch(spark), 0)
    assert found(counts) == {}
