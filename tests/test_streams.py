"""Streams read a table split into several files, one file per micro-batch,
and must end where the batch computation ends; restarts change nothing."""

from __future__ import annotations

import os

from supplyscore.operators import incremental as inc
from supplyscore.plans import scoring
from supplyscore.sources.tables import SegmentedStore
from supplyscore.streaming import evidence, scores

from conftest import SCHEMAS, rows_of_spark


def _ordered_files(store: str, table: str) -> None:
    """Give the part files increasing modification times in name order."""
    folder = os.path.join(store, f"{table}.parquet")
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))


def _store(make_store):
    rows = []
    dates = ["2024-01-05", "2023-12-01", "2024-01-05 10:00:00", "bad", "2024-02-01"]
    for i in range(1, 121):
        supplier = 1 + (i % 4)
        indicator = 1 + (i % 4)
        score = None if i % 11 == 0 else float((i * 37) % 101)
        rows.append((i, supplier, indicator, score, None, dates[i % 5], "Ana"))
    rows.append((121, 99, 1, 50.0, None, "2024-01-01", "Ana"))  # unknown supplier
    store = make_store(
        suppliers=[(1, "A"), (2, "B"), (3, "B"), (4, "C"), (5, "Idle")],
        assessments=rows, files_per_table=6,
        evidence=[(1, 5, "a.pdf", b"x", None), (2, None, "b.pdf", b"y", None), (3, 500, "c.pdf", None, None)],
    )
    _ordered_files(store, "esg_assessments")
    return store


def test_streamed_scores_equal_batch_scores(spark, make_store, scratch):
    store = _store(make_store)
    target = os.path.join(scratch, "scores")
    streamed = scores.stream_overall_scores(spark, store, target_root=target, max_files_per_trigger=1)
    batch = scoring.overall_scores(spark, store)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    seg = SegmentedStore(spark, f"{target}/tables")
    assert len(seg.segments(inc.COMMITS)) >= 6
    # A restart finds every file already taken and changes nothing.
    again = scores.stream_overall_scores(spark, store, target_root=target, max_files_per_trigger=1)
    assert rows_of_spark(again) == rows_of_spark(batch)


def test_replayed_batch_is_not_counted_twice(spark, make_store, scratch):
    store = _store(make_store)
    seg = SegmentedStore(spark, os.path.join(scratch, "replay"))
    from supplyscore.operators import scoring as ops
    from supplyscore.sources.store import load_store

    sums = inc.name_sums(ops.named_partials(load_store(spark, store)))
    inc.merge_batch(seg, sums, "batch-1")
    inc.merge_batch(seg, sums, "batch-1")
    assert rows_of_spark(inc.stored_scores(seg)) == rows_of_spark(scoring.overall_scores(spark, store))


def test_compaction_keeps_the_table(spark, make_store, scratch):
    store = _store(make_store)
    from supplyscore.operators import scoring as ops
    from supplyscore.sources.store import Store, load_store

    s = load_store(spark, store)
    seg = SegmentedStore(spark, os.path.join(scratch, "compact"))
    for i, cut in enumerate((30, 60, 90, 200)):
        lo = (0, 30, 60, 90)[i]
        part = Store(s.suppliers, s.indicators, s.assessments.where(f"id > {lo} AND id <= {cut}"))
        inc.merge_batch(seg, inc.name_sums(ops.named_partials(part)), f"b{i}")
        if i == 1:
            inc.compact(seg, "after-b1")
    assert inc.segments_since_compaction(seg) == 2
    assert rows_of_spark(inc.stored_scores(seg)) == rows_of_spark(scoring.overall_scores(spark, store))


def test_restarted_streams_repeat_nothing(spark, make_store, scratch):
    store = _store(make_store)
    daily_root, band_root = os.path.join(scratch, "d2"), os.path.join(scratch, "b2")
    first_daily = rows_of_spark(scores.stream_daily_scores(spark, store, target_root=daily_root, max_files_per_trigger=2))
    first_bands = rows_of_spark(scores.stream_risk_band_changes(spark, store, target_root=band_root, max_files_per_trigger=2))
    assert rows_of_spark(scores.stream_daily_scores(spark, store, target_root=daily_root)) == first_daily
    assert rows_of_spark(scores.stream_risk_band_changes(spark, store, target_root=band_root)) == first_bands


def test_keyed_table_compaction(spark, scratch):
    from supplyscore.sources.tables import compact_latest, read_latest, segments_since_compaction

    seg = SegmentedStore(spark, os.path.join(scratch, "keyed"))
    schema = "k STRING, v BIGINT"
    seg.write_segment("t", "a", spark.createDataFrame([("x", 1), ("y", 1)], schema))
    seg.write_segment("t", "b", spark.createDataFrame([("x", 2)], schema))
    compact_latest(seg, "t", ["k"], schema, "one")
    seg.write_segment("t", "c", spark.createDataFrame([("y", 3)], schema))
    assert segments_since_compaction(seg, "t") == 1
    assert sorted(tuple(r) for r in read_latest(seg, "t", ["k"], schema).collect()) == [("x", 2), ("y", 3)]


def test_append_compaction_keeps_rows(spark, scratch):
    seg = SegmentedStore(spark, os.path.join(scratch, "appends"))
    schema = "id BIGINT"
    for i in range(3):
        seg.write_segment("t", f"s{i}", spark.range(i * 10, i * 10 + 10).selectExpr("id"))
    seg.compact_appends("t", "one", schema)
    seg.write_segment("t", "s3", spark.range(30, 35).selectExpr("id"))
    assert seg.segments_since_compaction("t") == 1
    assert sorted(r.id for r in seg.read("t", schema).collect()) == list(range(35))


def test_a_feed_file_arriving_in_parts_is_one_load(spark, make_store, scratch):
    from conftest import SCHEMAS
    from supplyscore.streaming.feed import loaded_assessments, stream_feed_ingest

    def row(file, line, name, location):
        return (file, line, name, location, "Food", "GRI 302", "Energy", "Environmental", "50", None, "2024-01-01", "Ana")

    # The later part names the same supplier again and gives name A a new one.
    rows = [row("f1", 2, "A", "Oslo"), row("f2", 2, "A", "Oslo"), row("f1", 3, "A", "Oslo"), row("f1", 4, "A", "Rome"), row("f1", 5, None, "Rome")]

    def links(root):
        seg = SegmentedStore(spark, f"{root}/tables")
        suppliers = seg.read("suppliers").selectExpr("id as supplier_id", "name", "location")
        return rows_of_spark(loaded_assessments(seg).join(suppliers, "supplier_id").select("feed_file", "name", "location"))

    whole = os.path.join(scratch, "whole")
    expected = rows_of_spark(stream_feed_ingest(spark, make_store(feed=rows), target_root=whole))
    assert expected == {("f1", 4, 2, 3, 1): 1, ("f2", 1, 1, 1, 0): 1}
    for runs in (1, 2):
        store, root = make_store(feed=rows[:2]), os.path.join(scratch, f"parts-{runs}")
        if runs == 2:
            stream_feed_ingest(spark, store, target_root=root)
        for part in (rows[2:3], rows[3:]):
            spark.createDataFrame(part, SCHEMAS["assessment_feed"]).coalesce(1).write.mode("append").parquet(f"{store}/assessment_feed.parquet")
        got = stream_feed_ingest(spark, store, target_root=root, max_files_per_trigger=1)
        assert rows_of_spark(got) == expected
        assert links(root) == links(whole)
        assert rows_of_spark(stream_feed_ingest(spark, store, target_root=root)) == expected


def test_further_rows_of_a_feed_file_leave_stored_ids_alone(spark, make_store, scratch, monkeypatch):
    from conftest import SCHEMAS
    from supplyscore.streaming import feed

    def row(line, name, location, score="50"):
        return ("f1", line, name, location, "Food", "GRI 302", "Energy", "Environmental", score, None, "2024-01-01", "Ana")

    # Lines arrive out of order, and some register a name again: before, between and after its earlier rows.
    parts = [
        [row(10, "A", "Oslo"), row(11, "B", None), row(12, "C", "Bern")],
        [row(13, "A", "Rome"), row(14, "B", None), row(5, "C", "Kiel")],
        [row(2, "A", "Rome"), row(20, "B", "Lyon"), row(21, "D", "Graz", "bad")],
        [row(30, "C", "Kiel"), row(10, "A", "Oslo")],
    ]
    whole, root = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    expected = rows_of_spark(feed.stream_feed_ingest(spark, make_store(feed=sum(parts, [])), target_root=whole))
    monkeypatch.setattr(feed, "COMPACT_EVERY", 3)
    read = []
    load = feed.load_feed
    monkeypatch.setattr(feed, "load_feed", lambda spark, store, rows, *a, **k: read.append(rows.count()) or load(spark, store, rows, *a, **k))
    store = make_store(feed=parts[0])
    seen = {}

    def links(root):
        seg = SegmentedStore(spark, f"{root}/tables")
        suppliers = seg.read("suppliers").selectExpr("id as supplier_id", "name", "location")
        return rows_of_spark(feed.loaded_assessments(seg).join(suppliers, "supplier_id").select("name", "location"))

    for part in parts:
        if part is not parts[0]:
            spark.createDataFrame(part, SCHEMAS["assessment_feed"]).coalesce(1).write.mode("append").parquet(f"{store}/assessment_feed.parquet")
        got = feed.stream_feed_ingest(spark, store, target_root=root)
        seg = SegmentedStore(spark, f"{root}/tables")
        now = {("supplier", r.id): (r.name, r.location) for r in seg.read("suppliers").collect()}
        now |= {("assessment", r.id): r.score for r in seg.read("esg_assessments").collect()}
        assert seen.items() <= now.items()
        seen = now
    assert rows_of_spark(got) == expected == {("f1", 11, 7, 10, 1): 1}
    assert links(root) == links(whole)
    assert read == [len(part) for part in parts]
