"""File readers: BOM, blanks, quoting, metadata lines, single-quoted tokens, fixed width.

The files are small made-up samples written by the tests.
"""

from __future__ import annotations

from claimwise.sources import readers


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return str(path)


def test_normalize_name():
    assert readers.normalize_name("  bene birth-dt ") == "BENE_BIRTH_DT"
    assert readers.normalize_name("CMS-HCC\nModel Category V28") == "CMS_HCC_MODEL_CATEGORY_V28"
    assert readers.normalize_name("'ICD-10-CM Code'") == "ICD_10_CM_CODE"
    assert readers.normalize_name("﻿DESYNPUF_ID") == "DESYNPUF_ID"
    assert readers.normalize_name(readers.normalize_name("a / b")) == "A_B"


def test_raw_csv_keeps_text_exactly(spark, tmp_path):
    text = ("﻿desynpuf_id,bene birth dt,note\n"
            "00A1,19400101,\"one, two\"\n"
            "00A2,,NA\n"
            "00A3,19400230,\"say \"\"hi\"\"\"\n"
            "00A4,19400101,\"line\nbreak\"\n")
    df = readers.read_raw_csv(spark, write(tmp_path / "b.csv", text))
    assert df.columns == ["DESYNPUF_ID", "BENE_BIRTH_DT", "NOTE"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("00A1", "19400101", "one, two"), ("00A2", "", "NA"),
                    ("00A3", "19400230", 'say "hi"'), ("00A4", "19400101", "line\nbreak")]


def test_preamble_csv(spark, tmp_path):
    text = ("Crosswalk title,,\n"
            "2024-01-01\n"
            "   note   ,\n"
            "Diagnosis Code,Description,\"CMS-HCC\nModel Category V28\"\n"
            "A10,First,38\n"
            "B20,\"Second, with comma\",\n"
            "\"Note: footnote text\",,\n")
    df = readers.read_preamble_csv(spark, write(tmp_path / "h.csv", text))
    assert df.columns == ["DIAGNOSIS_CODE", "DESCRIPTION", "CMS_HCC_MODEL_CATEGORY_V28"]
    assert [tuple(r) for r in df.collect()] == [("A10", "First", "38"),
                                                ("B20", "Second, with comma", ""),
                                                ("Note: footnote text", "", "")]


def test_preamble_csv_with_many_columns_and_blank_cells(spark, tmp_path):
    names = ["A", "", *[f"C{i}" for i in range(3, 301)]]
    text = ("title\n   \nnote\n" + ",".join(names) + "\n" + ",".join(str(i) for i in range(1, 301)) + "\n")
    df = readers.read_preamble_csv(spark, write(tmp_path / "wide.csv", text))
    assert df.columns == ["A", "COLUMN_2", *names[2:]]
    assert [tuple(r) for r in df.collect()] == [tuple(str(i) for i in range(1, 301))]


def test_quoted_tokens(spark, tmp_path):
    text = ("'ICD-10-CM Code','Default CCSR Category IP',Description\n"
            "'A10','END002',\"'Has, comma'\"\n"
            "'B20',' ','it''s'\n")
    df = readers.read_quoted_token_csv(spark, write(tmp_path / "c.csv", text))
    assert df.columns == ["ICD_10_CM_CODE", "DEFAULT_CCSR_CATEGORY_IP", "DESCRIPTION"]
    assert [tuple(r) for r in df.collect()] == [("A10", "END002", "Has, comma"),
                                                ("B20", " ", "it''s")]


def test_fixed_width_codes(spark, tmp_path):
    text = ("A10     Short code padded   \n"
            "E119000 Seven character code\n"
            "short\n"
            "        Heading without code\n"
            "\n"
            "B2é    Accented é description\n")
    df = readers.read_fixed_width_codes(spark, write(tmp_path / "codes.txt", text))
    assert [tuple(r) for r in df.collect()] == [("A10", "Short code padded"),
                                                ("E119000", "Seven character code"),
                                                ("B2é", "Accented é description")]


def test_gem_seed_keeps_values(spark, tmp_path):
    text = ("icd9_code,icd10_code,approximate,no_map,combination,scenario,choice_list\n"
            "0010, a001 ,0,0,0,0,0\n"
            "250.00,E119,x,0,0,0,0\n")
    rows = [tuple(r) for r in readers.read_gem_seed(spark, write(tmp_path / "g.csv", text)).collect()]
    assert rows == [("0010", " a001 ", "0", "0", "0", "0", "0"),
                    ("250.00", "E119", "x", "0", "0", "0", "0")]
