"""Feed ingestion, validation and round trips on small hand-built stores."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from supplyscore.functions import parse_score, parse_timestamp, score_parses, strip_unicode
from supplyscore.operators.ordering import with_position
from supplyscore.plans import ingest, quality, views
from supplyscore.sources.feed import read_feed_csv, write_feed_csv
from supplyscore.sources.tables import SegmentedStore
from supplyscore.streaming.feed import stream_feed_ingest


def feed_row(file, line, name, code="GRI 302-1", score="78", location="Town", sector="Steel", date="2024-01-15",
             assessor="Ana", category="Environmental", title="Energy", notes=None):
    return (file, line, name, location, sector, code, title, category, score, notes, date, assessor)


def test_strip_unicode_is_idempotent(spark):
    # Edge white space of several kinds, made up for the test.
    values = ["\t a b \n", " x ", "  ", None, "inner  space"]
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    once = [r[0] for r in df.select(strip_unicode("t")).collect()]
    assert once == ["a b", "x", "", None, "inner  space"]
    twice = [r[0] for r in df.select(strip_unicode(strip_unicode("t"))).collect()]
    assert twice == once


def test_score_text(spark):
    texts = ["78", "78.0", " 81 ", "72.5", "1e2", "abc", "n/a", "nan", "", None, "7O", "-3", "101"]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    rows = df.select(parse_score("s").alias("v"), score_parses("s").alias("ok")).collect()
    assert [r.v for r in rows] == [78.0, 78.0, 81.0, 72.5, 100.0, None, None, None, None, None, None, -3.0, 101.0]
    assert [r.ok for r in rows] == [True] * 5 + [False, True, True, True, True, False, True, True]


def test_timestamps(spark):
    texts = ["2024-02-29", "2024-02-30", "2024-02-10 13:56:00", "2025-6-7", "31/12/2024", "unknown", None]
    df = spark.createDataFrame([(t,) for t in texts], "d STRING")
    got = [r[0] for r in df.select(parse_timestamp("d")).collect()]
    assert got[0] is not None and got[2] is not None
    assert got[1] is None and all(g is None for g in got[3:])


def test_validate_assessments_rules(spark, make_store, scratch):
    store = make_store(
        suppliers=[(1, "S")],
        assessments=[
            (1, 1, 1, -1.0, None, "2024-01-01", "Ana"),
            (2, 1, 1, 0.0, None, "2024-01-01", "Ana"),
            (3, 1, 1, 100.0, None, "2024-01-01", "Ana"),
            (4, 1, 1, 101.0, None, "2024-01-01", "Ana"),
            (5, 1, 1, 72.5, None, "2024-01-01", "\t"),
            (6, 1, 1, 50.0, None, "2024-02-30", "Ana"),
        ],
    )
    got = {r.id: r.reasons for r in quality.validate_assessments(spark, store, out_dir=scratch + "/v").collect()}
    assert got == {1: "bad score", 2: None, 3: None, 4: "bad score", 5: "bad score; blank assessor", 6: "bad date"}


def test_validate_evidence_size_limit(spark, make_store):
    limit = 10 * 1024 * 1024
    store = make_store(
        evidence=[
            (1, None, "at-limit.pdf", bytes(limit), None),
            (2, None, "over.PDF", bytes(limit + 1), None),
            (3, None, "empty.png", b"", None),
            (4, None, "notes.txt", b"x", None),
            (5, None, "archive.tar.gz ", None, None),
            (6, None, "noext", b"\x00\x01", None),
        ],
    )
    rows = {r.id: r for r in quality.validate_evidence(spark, store).collect()}
    assert rows[1].valid and rows[3].valid
    assert rows[2].reasons == "too large" and rows[2].extension == "pdf"
    assert rows[4].reasons == "bad extension"
    assert rows[5].reasons == "missing file; bad extension" and rows[5].extension == "gz "
    assert rows[6].extension is None and rows[6].byte_length == 2


def test_validate_suppliers_lists(spark, make_store, scratch):
    store = make_store(suppliers=[(1, " Acme ", "Lyon", "Steel", None), (2, "\t", None, "Steel", None)])
    rows = {r.id: r for r in quality.validate_suppliers(
        spark, store, allowed_locations=["Lyon"], allowed_sectors=["Food"], out_dir=scratch + "/v").collect()}
    assert rows[1].clean_name == "Acme" and rows[1].reasons == "unknown sector"
    assert rows[2].reasons == "blank name; unknown location; unknown sector"


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    one = with_position(df.coalesce(1), ["k"]).select("k", "position").collect()
    many = with_position(df.repartition(13), ["k"]).select("k", "position").collect()
    assert sorted(one) == sorted(many)
    assert sorted(r.position for r in one) == list(range(1, 501))
    assert all(r.position == r.k + 1 for r in one)


def test_positions_restart_per_group(spark):
    rows = [(g, i) for g in ("a", "b") for i in range(5)] + [("hot", i) for i in range(50)]
    df = spark.createDataFrame(rows, "g STRING, i INT").repartition(7)
    out = with_position(df, ["i"], partition_by=["g"]).collect()
    assert all(r.position == r.i + 1 for r in out)


def test_strict_category(spark, make_store):
    store = make_store()
    with pytest.raises(ValueError, match="Economic"):
        views.indicators_by_category(spark, store, "Economic", strict=True)
    rows = views.indicators_by_category(spark, store, "Economic").collect()
    assert [r.code for r in rows] == ["GRI 201"]
    assert views.indicators_by_category(spark, store, "environmental").count() == 0


def test_lookups_by_id_list(spark, make_store):
    store = make_store(
        suppliers=[(1, "A"), (2, "B")],
        evidence=[(1, None, "a.pdf", b"\x00abc\x00", None), (2, 5, "b.pdf", b"", None), (3, 5, "c.pdf", None, None)],
    )
    got = views.supplier_by_id(spark, store, ids=[2, 2, 99]).collect()
    assert [r.id for r in got] == [2]
    payload = {r.id: r for r in views.evidence_payload(spark, store, ids=[1, 2, 3, 3, 7]).collect()}
    assert bytes(payload[1].file_data) == b"\x00abc\x00" and payload[1].byte_length == 5
    assert bytes(payload[2].file_data) == b"" and payload[2].byte_length == 0
    assert payload[3].file_data is None and payload[3].byte_length is None


def test_catalogue_first_write_wins(spark, make_store, scratch):
    feed = [
        feed_row("f1.csv", 2, "A", code="GRI 999", title="First title", category="Social"),
        feed_row("f1.csv", 3, "A", code="GRI 999", title="Second title", category="Governance"),
        feed_row("f0.csv", 5, "A", code="GRI 302-1", title="Renamed", category="Social"),
    ]
    store = make_store(feed=feed)
    target = scratch + "/catalogue"
    first = {r.code: r for r in ingest.insert_indicators_if_absent(spark, store, target_root=target).collect()}
    assert first["GRI 999"].name == "First title" and first["GRI 999"].is_new
    assert first["GRI 302-1"].name == "Energy" and not first["GRI 302-1"].is_new
    again = ingest.insert_indicators_if_absent(spark, store, target_root=target).collect()
    assert not any(r.is_new for r in again) and len(again) == len(first)
    seeded = ingest.seed_indicator_catalogue(spark, store, target_root=target).collect()
    seeded_again = ingest.seed_indicator_catalogue(spark, store, target_root=target, run_id="again").collect()
    assert sorted(seeded) == sorted(seeded_again)
    # The 30 seed codes (the four starting codes are among them) plus GRI 999.
    assert len({r.code for r in seeded}) == 31


def _bulk_feed():
    rows = []
    for i, (name, code, score) in enumerate([
        ("V01", "GRI 302-1", "78"), ("V02", "GRI 302-1", "72"), ("V01", "GRI 201", "81"),
        (None, "GRI 302-1", "50"), ("V03", "GRI 999", "60"), ("V03", "GRI 401-1", "abc"),
        ("V03", "GRI 401-1", " 82 "), ("V04", "GRI 205-1", "n/a"),
    ]):
        rows.append(feed_row("in/a.csv", i + 2, name, code=code, score=score))
    rows.append(feed_row("in/b.csv", 2, "V01", location="Elsewhere", code="GRI 401-1", score="90"))
    return rows


def test_bulk_load_rules_and_repeat(spark, make_store, scratch):
    store = make_store(feed=_bulk_feed())
    target = scratch + "/store"
    first = ingest.bulk_load(spark, store, target_root=target, load_id="one").collect()[0]
    assert first.rows_read == 9 and first.rows_rejected == 3 and first.assessments_loaded == 6
    assert first.suppliers_created == 5 and first.indicators_inserted == 12
    seg = SegmentedStore(spark, target, base_dir=store)
    loaded = seg.read("esg_assessments").collect()
    # V01 maps to its triple that first appeared last: the one from b.csv.
    v01 = {r.id for r in seg.read("suppliers").where("name = 'V01'").collect()}
    assert len(v01) == 2
    reasons = sorted(r.reason for r in seg.read("feed_rejects").collect())
    assert reasons == ["bad score", "missing supplier name", "unknown indicator"]
    second = ingest.bulk_load(spark, store, target_root=target, load_id="two").collect()[0]
    assert second.indicators_inserted == 0 and second.suppliers_created == 5
    assert seg.read("esg_assessments").count() == 2 * len(loaded)
    assert seg.read("suppliers").count() == 10


@pytest.mark.parametrize("step", ["indicators", "suppliers", "assessments", "rejects"])
def test_interrupted_load_resumes_to_the_same_store(spark, make_store, scratch, step):
    store = make_store(feed=_bulk_feed())
    clean_root, broken_root = scratch + "/clean", scratch + "/broken"
    whole = ingest.resume_bulk_load(spark, store, target_root=clean_root, load_id="L").collect()
    with pytest.raises(ingest.LoadInterrupted):
        ingest.resume_bulk_load(spark, store, target_root=broken_root, load_id="L", stop_after=step)
    resumed = ingest.resume_bulk_load(spark, store, target_root=broken_root, load_id="L").collect()
    again = ingest.resume_bulk_load(spark, store, target_root=broken_root, load_id="L").collect()
    assert resumed == whole == again
    a, b = SegmentedStore(spark, clean_root, store), SegmentedStore(spark, broken_root, store)
    for table in ("gri_indicators", "esg_assessments", "feed_rejects"):
        assert sorted(a.read(table).collect()) == sorted(b.read(table).collect())
    cols = ["id", "name", "location", "sector"]
    assert sorted(a.read("suppliers").select(cols).collect()) == sorted(b.read("suppliers").select(cols).collect())


def test_feed_csv_round_trip(spark, scratch):
    # Values made up for the test: commas, quotes, line breaks, edge spaces, non-ASCII.
    rows = [
        feed_row("x", 2, "Acme, Inc.", notes='says "hi"'),
        feed_row("x", 3, " padded ", notes="line\nbreak", location="Zürich"),
        feed_row("x", 4, "Ünïcode ✓", notes="", score=None),
    ]
    df = spark.createDataFrame(rows, "feed_file STRING, line_no BIGINT, supplier_name STRING, location STRING, "
                               "sector STRING, gri_indicator_code STRING, gri_indicator_name STRING, gri_category STRING, "
                               "score STRING, evidence_notes STRING, assessed_date STRING, assessor STRING")
    path = os.path.join(scratch, "feed.csv")
    write_feed_csv(df.coalesce(1), path)
    files = sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))
    # A second file with the same rows in another column order.
    other = os.path.join(scratch, "other.csv")
    cols = list(reversed(df.columns[2:]))
    df.select(*cols).coalesce(1).write.options(header="true", quote='"', escape='"', nullValue="", emptyValue='""',
                                               ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(other)
    files += sorted(os.path.join(other, f) for f in os.listdir(other) if f.endswith(".csv"))
    back = read_feed_csv(spark, files)
    want = sorted(tuple(r)[2:] for r in df.collect()) * 2
    want.sort()
    got = sorted(tuple(r)[2:] for r in back.collect())
    assert got == want
    assert sorted(r.line_no for r in back.collect()) == [2, 2, 3, 3, 4, 4]
    assert {r.feed_file for r in back.collect()} == set(files)


def test_feed_csv_binds_by_name_and_refuses_missing_columns(spark, scratch):
    reordered = os.path.join(scratch, "reordered.csv")
    header = "assessor,score,supplier_name,location,sector,gri_indicator_code,gri_indicator_name,gri_category,evidence_notes,assessed_date,extra"
    with open(reordered, "w", encoding="utf-8") as f:
        f.write(header + "\nAna,78,Acme,Lyon,Steel,GRI 302-1,Energy,Environmental,ok,2024-01-15,x\n")
    row = read_feed_csv(spark, [reordered]).collect()[0]
    assert row.supplier_name == "Acme" and row.score == "78" and row.assessor == "Ana"
    broken = os.path.join(scratch, "broken.csv")
    with open(broken, "w", encoding="utf-8") as f:
        f.write("supplier_name,score\nAcme,78\n")
    with pytest.raises(ValueError, match="missing columns"):
        read_feed_csv(spark, [broken])


def test_running_totals_split_hot_group(spark):
    from supplyscore.operators.ordering import running_totals

    rows = [("hot", i, 1) for i in range(300)] + [("cold", i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "g STRING, i INT, v INT").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = running_totals(df, ["g"], ["i"], ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert all(r.v_run == (r.i + 1) * r.v for r in out)


def test_feed_table_missing_column_fails(spark, scratch):
    import os as _os

    folder = _os.path.join(scratch, "store_missing")
    spark.createDataFrame([("f", 2, "Acme")], "feed_file STRING, line_no BIGINT, supplier_name STRING").write.parquet(
        _os.path.join(folder, "assessment_feed.parquet")
    )
    with pytest.raises(ValueError, match="missing columns"):
        ingest.read_assessment_feed(spark, folder)


def test_audit_fails_without_a_parent_table(spark, scratch):
    import os as _os

    folder = _os.path.join(scratch, "store_no_parent")
    spark.createDataFrame([], "id BIGINT, name STRING, location STRING, sector STRING, created_at TIMESTAMP").write.parquet(
        _os.path.join(folder, "suppliers.parquet")
    )
    with pytest.raises(AnalysisException, match="gri_indicators"):
        quality.store_integrity_audit(spark, folder, out_dir=_os.path.join(scratch, "audit"))


def test_a_code_stored_twice_means_its_first_indicator(spark, make_store, scratch):
    twice = [(7, "GRI 302-1", "Energy", "Environmental", None), (5, "GRI 302-1", "Energy", "Environmental", None)]
    rows = [feed_row("f", 2, "Acme"), feed_row("f", 3, "Acme", score="bad"), feed_row("f", 4, "New")]
    store = make_store(suppliers=[(1, "Acme")], indicators=twice, feed=rows)
    found = {(r.line_no, r.indicator_id) for r in ingest.resolve_assessment_keys(spark, store).collect()}
    assert found == {(2, 5), (3, 5)}
    assert [r.line_no for r in ingest.unresolved_assessments(spark, store).collect()] == [4]
    entered = ingest.assessment_entry(spark, store, target_root=os.path.join(scratch, "entry")).collect()
    assert sorted((r.line_no, r.accepted) for r in entered) == [(2, True), (3, False), (4, False)]

    root = os.path.join(scratch, "load")
    loaded = ingest.bulk_load(spark, store, target_root=root).first()
    assert (loaded.rows_read, loaded.assessments_loaded, loaded.rows_rejected) == (3, 2, 1)
    resumed = ingest.resume_bulk_load(spark, store, target_root=os.path.join(scratch, "resumed")).first()
    assert (resumed.assessments_loaded, resumed.rows_rejected) == (2, 1)
    assert SegmentedStore(spark, root).read("esg_assessments").where("indicator_id = 5").count() == 2
    streamed = stream_feed_ingest(spark, store, target_root=os.path.join(scratch, "stream")).first()
    assert (streamed.assessments_loaded, streamed.rows_rejected) == (2, 1)
    write_feed_csv(spark.read.parquet(f"{store}/assessment_feed.parquet"), os.path.join(scratch, "feed"))
    files = glob.glob(os.path.join(scratch, "feed", "*.csv"))
    assert ingest.load_csv_files(spark, store, files, target_root=os.path.join(scratch, "csv")).first().assessments_loaded == 2
