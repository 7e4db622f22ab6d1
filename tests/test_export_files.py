"""Cleaning from delimited files: whole cells, line numbers, and no dependence on how files are split."""

from __future__ import annotations

import os

import pytest

from tessera.plans import cleaning

HEADER = "imie i nazwisko;email;telefon;miasto;NIP;data zamowienia;kwota"
# Made-up orders; the first file has quoted cells with every special character.
FILES = {
    "a b.csv": f'﻿{HEADER}\r\n"Ala ""Ola"" Nowa\nMarks";ala@x.pl;"600 700;800";NA;;2025-01-02;"1;5"\r\n;;;;;;\r\n\r\nJan;jan@x.pl;;;;2025-01-01;10\r\n',
    "b.csv": "email;imie i nazwisko;kwota;data zamowienia\njan@x.pl;Jan B;10;2025-01-01\nEwa@x.pl;Ewa;;\n",
}


@pytest.fixture()
def exports(scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_cleaning_job_writes_register_and_report(spark, exports, scratch_dir):
    register = cleaning.clean_export_files(spark, exports, f"{scratch_dir}/out")
    got = [(r.position, r.file_name, r.line_no, r.full_name, r.email) for r in register.orderBy("position").collect()]
    assert got == [(1, "a b.csv", 3, "Jan", "jan@x.pl"), (2, "a b.csv", 1, 'Ala "Ola" Nowa\nMarks', "ala@x.pl"), (3, "b.csv", 2, "Ewa", "ewa@x.pl")]
    report = spark.read.parquet(f"{scratch_dir}/out/change_report").first()
    assert (report.rows_in, report.junk_removed, report.duplicates_removed, report.rows_out) == (5, 1, 1, 3)
