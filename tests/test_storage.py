"""Stored tables and views: earlier results stay readable, and each layer has its namespace."""

from __future__ import annotations

from pathlib import Path

from claimwise import jobs
from claimwise.plans.storage import current_path, remove_temporary_folders, replace_table, stored_copy
from claimwise.session import shared_dir


def test_held_result_survives_a_second_run(spark):
    held = replace_table(spark.range(5), "storage_test", "numbers")
    first = current_path(spark, "storage_test", "numbers")
    replace_table(spark.range(7), "storage_test", "numbers")
    assert (held.count(), spark.table("storage_test.numbers").count()) == (5, 7)
    assert current_path(spark, "storage_test", "numbers") != first


def test_a_run_leaves_only_its_tables_behind(spark):
    other = Path(shared_dir(spark)) / "not-ours"
    other.mkdir()
    copy = stored_copy(spark.range(5), "storage-test")
    (folder,) = Path(shared_dir(spark)).glob("storage-test-*")
    kept = replace_table(copy, "storage_test", "from_copy")
    remove_temporary_folders()
    assert not folder.exists() and other.exists()
    assert kept.count() == 5


def test_replaced_table_may_change_its_columns(spark):
    replace_table(spark.range(5), "storage_test", "reshaped")
    replace_table(spark.range(3).selectExpr("id", "id + 1 AS next"), "storage_test", "reshaped")
    assert spark.table("storage_test.reshaped").columns == ["id", "next"]


def test_each_layer_is_readable_by_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    published = jobs.publish_layers(spark, folder).collect()
    assert {(r.layer, r.kind) for r in published} == {
        ("staging", "view"), ("intermediate", "view"), ("marts", "table")}
    for row in published:
        assert spark.table(f"{row.layer}.{row.relation_name}").count() == row.row_count
    for name, job in (("int_claims_with_diagnoses", jobs.claim_diagnoses), ("int_claims_with_ccs", jobs.attach_ccsr)):
        view, expected = spark.table(f"intermediate.{name}"), job(spark, folder)
        assert view.columns == expected.columns
        assert view.exceptAll(expected).isEmpty() and expected.exceptAll(view).isEmpty()


def test_stored_copies_are_packed_tightly(spark):
    assert all(".zstd." in name for name in stored_copy(spark.range(5), "numbers").inputFiles())
