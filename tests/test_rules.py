"""Value tables for the native rules, odd values included."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmkit.functions import markup
from firmkit.functions import rules as R
from firmkit.operators import extract as X


def apply(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


NBSP = "\u00a0"


def test_pad_tax_id(spark):
    cases = {
        "1234567": "01234567", "1234567.0": "01234567", "123456789": "123456789", "12.75": "00000012",
        "-12": "-0000012", "+5": "+0000005", "AB1": "00000AB1", ".5": "00000000", "": "", None: None,
        "01234567": "01234567",
    }
    assert apply(spark, R.pad_tax_id, list(cases)) == list(cases.values())
    # applying it twice equals once
    once = apply(spark, R.pad_tax_id, list(cases))
    assert apply(spark, R.pad_tax_id, once) == once


def test_repair_phone(spark):
    cases = {
        "67000111.0": "067000111", "68000111": "068000111", "69 000 111": "069 000 111",
        "20000111.0": "20000111", "067000111": "067000111", "38267000111": "38267000111",
        "+382 67 000 111": "+382 67 000 111", "": "", None: None,
    }
    assert apply(spark, R.repair_phone, list(cases)) == list(cases.values())


def test_repair_code(spark):
    cases = {"4711.0": "4711", "111.0": "111", "1.0.0": "1.0", "47.01": "47.01", "4711.00": "4711.00",
             "": "", None: None}
    assert apply(spark, R.repair_code, list(cases)) == list(cases.values())


def test_fold_diacritics(spark):
    cases = {
        "šŠčČćĆđĐžŽ": "sScCcCdjDjzZ", "NIKŠIĆ": "NIKSIC", "ĐAK": "DjAK", "śź é": "śź é",
        "š": "š", "Жарко": "Жарко", None: None, "": "",
    }
    got = apply(spark, R.fold_diacritics, list(cases))
    assert got == list(cases.values())
    assert apply(spark, R.fold_diacritics, got) == got


def test_local_amount(spark):
    cases = {
        "1.234.567,89 €": "1234567.89", "-5.000,00": "5000.00", "1,234.56": "1.23456",
        "2023. godine": "2023", "1,2,3": "1.2.3", ",": ".", "ALFA D.O.O.": "", "n/a": None,
    }
    assert apply(spark, R.local_amount, list(cases)) == list(cases.values())


def test_clean_key(spark):
    cases = {
        "\ufeff01045914 \r": "01045914", " 01018204": "01018204", "\t01021100": "01021100",
        " \x1f01\x1c ": "01", "0 1": "0 1", "   \t ": "", f"{NBSP}02{NBSP}": "02", " \ufeff01": "\ufeff01",
    }
    assert apply(spark, R.clean_key, list(cases)) == list(cases.values())


def test_audit_predicates(spark):
    assert apply(spark, R.pib_issue, ["1234567", "12345678.0", "123456789", "01234567", None, ""]) == [
        True, True, True, False, False, False]
    assert apply(spark, R.phone_issue, ["67000111", "020.000.111", "067000111", None, ""]) == [
        True, True, False, False, False]
    assert apply(spark, R.kd_issue, ["4711.0", "47.01", "4711", None]) == [True, True, False, False]
    assert apply(spark, R.diacritic_issue, ["Čelik", "Celik", "ś", None]) == [True, False, False, False]


def test_typed_numbers(spark):
    assert [str(v) if v is not None else None for v in apply(spark, R.revenue_number, [
        "1234567.89", "1.005", "-1.005", "12", "1.2.3", "", None, "12345678901234567", "+3.10"])] == [
        "1234567.89", "1.01", "-1.01", "12.00", None, None, None, None, "3.10"]
    assert apply(spark, R.employee_number, ["12", "12.0", "nema", "99999999999", "-3", None]) == [
        12, 12, None, None, -3, None]


@pytest.mark.parametrize("text,want", [
    ("noreply@alfa.invalid Info@Alfa.invalid", "Info@Alfa.invalid"),
    ("a@alfa.invalidTelefon", "a@alfa.invalidTelefon"),
    ("a@alfa.invalid|Tel", "a@alfa.invalid|Tel"),
    ("contest@alfa.invalid", None),
    ("a@mail2.example.com", None),
    ("žana@alfa.invalid", None),
    ("a@alfa.invalid067", None),
])
def test_first_email(spark, text, want):
    assert apply(spark, lambda c: X.first_email(X.email_candidates(c)), [text]) == [want]


@pytest.mark.parametrize("text,want", [
    ("020 000 111, +382 67 000 222", "+382 67 000 222"),
    ("123 456 789, 069-000-111", "069-000-111"),
    (f"067{NBSP}000{NBSP}111", f"067{NBSP}000{NBSP}111"),
    ("4111111111111111", "411111111"),
    ("067/000-111", None),
    ("PIB 01234567", None),
    ("+382 (0)67 000 111", None),
])
def test_first_phone(spark, text, want):
    assert apply(spark, lambda c: X.first_phone(X.phone_candidates(c)), [text]) == [want]


@pytest.mark.parametrize("text,want", [
    ("2019 KD: 4711", "4711"), ("kd0111", "0111"), ("2019 NKD 62010", "6201"),
    ("Osnovano 2019, KD: 47.11", "2019"), ("PIB 01234567", "0123"), ("KD: 471", None),
])
def test_activity_code(spark, text, want):
    assert apply(spark, X.activity_code, [text]) == [want]


def test_pages_of_one_batch_are_parsed_a_few_at_a_time():
    pages = [None if i % 7 == 0 else f"<h1>Company {i}</h1><a href='/firma/{i}'>profile</a>" for i in range(500)]
    base = ["http://example.com/"] * len(pages)
    pieces = list(markup._parse_batch.func(iter([(pa.array(pages, pa.string()), pa.array(base))])))
    assert max(map(len, pieces)) <= markup.PAGES_AT_ONCE
    assert [row for piece in pieces for row in piece.to_pylist()] == [markup.parse_page(*page) or markup._EMPTY for page in zip(pages, base)]
