"""Repaired feed rows, suggested suppliers, reused evidence and dossiers against
plain Python over the same tables."""

from __future__ import annotations

import glob
import hashlib
import json
import re
from collections import defaultdict

import pytest

from supplyscore.functions.coerce import parse_score, score_parses
from supplyscore.plans import dossiers, evidence, repair, scoring
from supplyscore.sources.store import read_table

from conftest import sf_dir

DATA = ["sf0.001", "odd"]


def rows(spark, store, name, *columns):
    return [tuple(r) for r in read_table(spark, store, name).select(*columns).collect()]


def name_key(name):
    return " ".join(re.split(r"\s+", name.strip())).lower() if name else ""


def edits(a, b):
    """Edit distance, one row of the table at a time."""
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def suggestions(names, feed, most):
    """The closest supplier of each unregistered name, by comparing all pairs."""
    registered, found = {n for _, n in names}, {}
    keyed = [(name_key(n), i, n) for i, n in names if name_key(n)]
    for name in {n for n in feed if name_key(n)} - registered:
        key = name_key(name)
        near = [(edits(key, k), -i, n) for k, i, n in keyed if abs(len(k) - len(key)) <= most]
        if near and min(near)[0] <= most:
            distance, i, known = min(near)
            found[name] = (feed.count(name), -i, known, distance)
    return found


@pytest.mark.parametrize("data", DATA)
def test_suggested_suppliers_equal_all_pairs(spark, data):
    store = sf_dir(data)
    feed = [n for n, in rows(spark, store, "assessment_feed", "supplier_name")]
    got = {r[0]: tuple(r)[1:] for r in repair.suggest_supplier_matches(spark, store).collect()}
    assert got == suggestions(rows(spark, store, "suppliers", "id", "name"), feed, 2)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_names_of_any_length_are_matched(spark, make_store, most):
    # Names made up for the test: short, around the length where pieces take over, and long.
    import random

    draw = random.Random(7)
    names, feed = [], []
    for i, size in enumerate([1, 2, 3, 9, 30, 46, 47, 48, 49, 50, 51, 52, 53, 90, 400] * 3, 1):
        name = "".join(draw.choice("abcdefgé😀") for _ in range(size))
        names.append((i, name))
        for changes in range(5):
            text = list(name)
            for _ in range(changes):
                at = draw.randrange(len(text) + 1)
                text[at : at + draw.randrange(2)] = draw.choice(["", "x", "a"])
            feed.append("".join(text))
    lines = [("f.csv", i, n) + (None,) * 9 for i, n in enumerate(feed, 2)]
    store = make_store(suppliers=names, feed=lines)
    got = {r[0]: tuple(r)[1:] for r in repair.suggest_supplier_matches(spark, store, most).collect()}
    assert got == suggestions(names, feed, most)


def test_suppliers_and_their_marks_are_not_broadcast(spark):
    plan = repair.suggest_supplier_matches(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"Broadcast\w*Join \[(mark|near_key|supplier_name)#", plan)


@pytest.mark.parametrize("data", DATA)
def test_repaired_rows(spark, data, scratch):
    store = sf_dir(data)
    suppliers, codes = rows(spark, store, "suppliers", "id", "name"), rows(spark, store, "gri_indicators", "id", "code")

    def lookup(pairs, key, choose):
        exact, near = defaultdict(list), defaultdict(list)
        for i, text in pairs:
            exact[text].append(i)
            near[key(text)].append(i)
        near.pop("", None)
        return lambda text: (
            (choose(exact[text]), True) if text in exact else (choose(near[key(text)]) if text and key(text) in near else None, False)
        )

    supplier, indicator = lookup(suppliers, name_key, max), lookup(codes, lambda c: re.sub(r"\s+", "", c).lower(), min)
    feed = read_table(spark, store, "assessment_feed")
    want = []
    for file, line, name, code, ok in feed.select("feed_file", "line_no", "supplier_name", "gri_indicator_code", score_parses("score")).collect():
        (s, known), (g, coded) = supplier(name), indicator(code)
        if not (known and coded):
            reason = "unknown supplier" if s is None else "unknown indicator" if g is None else None if ok else "bad score"
            want.append((file, line, s, g, reason))
    for _ in range(2):  # The second run repeats the first and stores nothing more.
        got = [tuple(r) for r in repair.repair_feed_rows(spark, store, f"{scratch}/store", "once").collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
    stored = spark.read.parquet(f"{scratch}/store/esg_assessments/*")
    assert stored.count() == sum(w[-1] is None for w in want) == stored.select("id").distinct().count()
    last = max(i for i, in rows(spark, store, "esg_assessments", "id"))
    assert stored.where(f"id <= {last}").count() == 0
    scores = feed.select(parse_score("score").alias("score"))
    assert stored.select("score").subtract(scores).count() == 0


@pytest.mark.parametrize("data", DATA)
def test_reused_evidence(spark, data):
    store = sf_dir(data)
    names = dict(rows(spark, store, "suppliers", "id", "name"))
    owner = {i: names.get(s) for i, s in rows(spark, store, "esg_assessments", "id", "supplier_id")}
    files = dict(rows(spark, store, "delivered_files", "path", "content"))
    uses = rows(spark, store, "evidence_files", "assessment_id", "filename", "file_data")
    manifest = rows(spark, store, "evidence_manifest", "file_path", "assessment_id")
    uses += [(a, p.split("/")[-1], files.get(p)) for p, a in manifest if p is not None]
    found = defaultdict(lambda: defaultdict(set))
    for assessment, filename, content in uses:
        if content and owner.get(assessment) is not None:
            found[hashlib.sha256(content).hexdigest()][owner[assessment]].add((assessment, filename))
    want = {
        (digest, name): (len({a for a, _ in used}), sorted({f for _, f in used}))
        for digest, by_name in found.items() if len(by_name) > 1 for name, used in by_name.items()
    }
    got = {(r[0], r[1]): (r[2], r[3]) for r in evidence.reused_evidence(spark, store).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_dossiers(spark, data, scratch):
    store = sf_dir(data)
    got = {r["id"]: r for r in dossiers.supplier_dossiers(spark, store, f"{scratch}/out").collect()}
    files = defaultdict(list)
    for _, assessment, filename in sorted(rows(spark, store, "evidence_files", "id", "assessment_id", "filename")):
        files[assessment].append(filename)
    entries = defaultdict(list)
    for r in scoring.enriched_assessments(spark, store).collect():
        entries[r["supplier_id"]].append(r)
    scores = {r["supplier_id"]: (r["overall_score"], r["risk_level"]) for r in scoring.supplier_drilldown_score(spark, store).collect()}
    suppliers = rows(spark, store, "suppliers", "id", "name", "location", "sector")
    assert len(got) == len(suppliers)
    for supplier in suppliers:
        document = got[supplier[0]]
        assert tuple(document)[:6] == supplier + scores.get(supplier[0], (None, None))
        want = sorted(entries[supplier[0]], key=lambda r: (r["category"], r["indicator_code"], r["id"]))
        assert repr([tuple(x) for x in document["assessments"]]) == repr([
            (*(r[c] for c in dossiers.ENTRY[:-1]), files[r["id"]]) for r in want
        ])
    lines = [json.loads(line) for path in glob.glob(f"{scratch}/out/json/part-*") for line in open(path, encoding="utf-8", newline="\n")]
    assert {x["id"]: len(x["assessments"]) for x in lines} == {i: len(r["assessments"]) for i, r in got.items()}
    assert all(set(x) == set(next(iter(got.values())).asDict()) for x in lines)
