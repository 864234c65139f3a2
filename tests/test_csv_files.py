"""CSV files: exact field text, headers, and loads of delivered files."""

from __future__ import annotations

import glob
import os

import pytest

from supplyscore.plans import ingest

HEADER = (
    "supplier_name,location,sector,gri_indicator_code,gri_indicator_name,gri_category,score,evidence_notes,"
    "assessed_date,assessor"
)


def _text(path: str) -> str:
    parts = sorted(glob.glob(f"{path}/part-*"))
    return "".join(open(p, encoding="utf-8", newline="").read() for p in parts)


def _file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_delivered_files_load_together(spark, make_store, scratch):
    first = _file(scratch, "one.csv", f'{HEADER}\n A ,Oslo,"",GRI 302,Energy,Environmental,80,"two\nlines",2024-01-01,Ana\n,,,GRI 302,,,5,,,\n')
    turned = ",".join(["extra", *reversed(HEADER.split(","))])
    second = _file(scratch, "two 2.csv", f'{turned}\nx,Ana,2024-01-01,,60,Environmental,Energy,GRI 302,,Oslo," A "\n')
    out = os.path.join(scratch, "loaded")
    got = ingest.load_csv_files(spark, make_store(), [first, second], target_root=out).collect()
    assert [tuple(r) for r in got] == [(2, 3, 1, 2, 1, 70.0, 60.0, 80.0)]


def test_a_file_without_a_column_stops_the_load(spark, make_store, scratch):
    good = _file(scratch, "good.csv", f"{HEADER}\nA,Oslo,Food,GRI 302,Energy,Environmental,80,,2024-01-01,Ana\n")
    bad = _file(scratch, "bad.csv", "supplier_name,location\nA,Oslo\n")
    out = os.path.join(scratch, "refused")
    with pytest.raises(ValueError, match="missing columns"):
        ingest.load_csv_files(spark, make_store(), [good, bad], target_root=out)
    assert not os.path.exists(out)
