"""The jobs against plain-Python statements of the same rules, on whole test tables."""

from __future__ import annotations

import calendar
import math
import os
from collections import Counter

import pytest

import bruteforce as B
from conftest import same_float, same_rows
from tradeflow import jobs

FOLDERS = ["odd", "mid"]


def _t(folder, name):
    return os.path.join(folder, f"{name}.parquet")


def _frames(folder):
    return B.read_rows(_t(folder, "feed_frames"), ["seq", "frame"])


def _subs(folder):
    return B.read_rows(_t(folder, "subscriptions"))


def _records(folder):
    return B.read_rows(_t(folder, "topic_messages"))


@pytest.mark.parametrize("which", FOLDERS)
def test_feed_rejects_and_published(spark, tables, which):
    folder = tables[which]
    outcomes = B.feed_outcomes(_frames(folder), _subs(folder))
    expected_rejects = [
        (seq, "feed", o, frame)
        for seq, (o, _t_, frame) in outcomes.items()
        if o not in ("published", "out_of_scope")
    ]
    actual = [tuple(r) for r in jobs.feed_rejects(spark, folder).collect()]
    assert same_rows(actual, expected_rejects)

    expected_pub = [
        (seq, "market-trades", t[0], t[1], t[2], t[3])
        for seq, (o, t, _f) in outcomes.items()
        if o == "published"
    ]
    published = [tuple(r) for r in jobs.feed_to_topic(spark, folder).collect()]
    assert same_rows(published, expected_pub)


@pytest.mark.parametrize("which", FOLDERS)
def test_normalize_feed(spark, tables, which):
    folder = tables[which]
    expected = B.normalize_feed(_frames(folder))
    actual = [tuple(r) for r in jobs.normalize_feed(spark, folder).collect()]
    assert same_rows(actual, expected)


@pytest.mark.parametrize("which", FOLDERS)
def test_subscribed_frames_and_type_counts(spark, tables, which):
    folder = tables[which]
    frames = _frames(folder)
    types, symbols = B.active_sets(_subs(folder))
    expected = []
    classes = Counter()
    for r in B.distinct_by(frames, lambda r: r["seq"]):
        obj = B.parse_object(r["frame"])
        if obj is None:
            classes["malformed"] += 1
            continue
        t = obj.get("type")
        classes[t if type(t) is str else "(none)"] += 1
        sym = obj.get("symbol_id")
        if type(t) is str and type(sym) is str and t in types and sym in symbols:
            expected.append((r["seq"], r["frame"]))
    actual = [tuple(r) for r in jobs.subscribed_frames(spark, folder).collect()]
    assert same_rows(actual, expected)
    counts = {r["frame_type"]: r["frames"] for r in jobs.frame_type_counts(spark, folder).collect()}
    assert counts == dict(classes)


@pytest.mark.parametrize("which", FOLDERS)
def test_topic_decode_and_rejects(spark, tables, which):
    folder = tables[which]
    outcomes = B.topic_outcomes(_records(folder))
    expected_decoded = [
        (*pos, t[0], t[1], t[2], t[3])
        for pos, (reason, t, _raw, _ms, _ts) in outcomes.items()
        if reason in (None, "bad_timestamp")
    ]
    decoded = [tuple(r) for r in jobs.decode_topic(spark, folder).collect()]
    assert same_rows(decoded, expected_decoded)
    expected_rejects = [
        (*pos, "ingest", reason, raw) for pos, (reason, _t, raw, _ms, _ts) in outcomes.items() if reason
    ]
    rejects = [tuple(r) for r in jobs.topic_rejects(spark, folder).collect()]
    assert same_rows(rejects, expected_rejects)


@pytest.mark.parametrize("which", FOLDERS)
def test_ingest_batch_and_stream(spark, tables, which):
    folder = tables[which]
    current = B.ingest_current(_records(folder))
    expected = [(k, p, ms, s) for k, (p, ms, s) in current.items()]
    for job in (jobs.ingest_topic_batch, jobs.ingest_topic_stream):
        actual = [tuple(r) for r in job(spark, folder).collect()]
        assert same_rows(actual, expected), job.__name__
    live = jobs.live_report_stream(spark, folder).collect()[0]
    prices = [v[0] for v in current.values()]
    sizes = [v[2] for v in current.values()]
    assert same_float(live["avg_price"], B.mean(prices))
    assert same_float(live["total_size"], math.fsum(sizes))


@pytest.mark.parametrize("which", FOLDERS)
def test_lateness_profile(spark, tables, which):
    folder = tables[which]
    per_asset = {}
    for pos, (reason, t, _raw, append_ms, _ts) in B.topic_outcomes(_records(folder)).items():
        if reason is not None:
            continue
        lag = append_ms - t[4]
        n, late, worst = per_asset.get(t[0], (0, 0, None))
        per_asset[t[0]] = (n + 1, late + (lag > 60_000), lag if worst is None else max(worst, lag))
    expected = [(a, *v) for a, v in per_asset.items()]
    actual = [tuple(r) for r in jobs.lateness_profile(spark, folder).collect()]
    assert same_rows(actual, expected)


@pytest.mark.parametrize("which", FOLDERS)
def test_feed_to_store_batch_and_stream(spark, tables, which):
    folder = tables[which]
    current = B.feed_store_current(_frames(folder), _subs(folder))
    expected = [(k, p, ms, s) for k, (p, ms, s) in current.items()]
    for job in (jobs.feed_to_store, jobs.feed_to_store_stream):
        actual = [tuple(r) for r in job(spark, folder).collect()]
        assert same_rows(actual, expected), job.__name__
    report = jobs.feed_to_report(spark, folder).collect()[0]
    assert same_float(report["avg_price"], B.mean(v[0] for v in current.values()))
    assert same_float(report["total_size"], math.fsum(v[2] for v in current.values()))


@pytest.mark.parametrize("which", FOLDERS)
def test_feed_to_topic_stream_equals_batch(spark, tables, which):
    folder = tables[which]
    batch = [tuple(r) for r in jobs.feed_to_topic(spark, folder).collect()]
    stream = [tuple(r) for r in jobs.feed_to_topic_stream(spark, folder).collect()]
    assert same_rows(stream, batch)


@pytest.mark.parametrize("which", FOLDERS)
def test_reject_summary(spark, tables, which):
    folder = tables[which]
    counts = Counter()
    for o, _t, _f in B.feed_outcomes(_frames(folder), _subs(folder)).values():
        if o not in ("published", "out_of_scope"):
            counts[("feed", o)] += 1
    for reason, *_ in B.topic_outcomes(_records(folder)).values():
        if reason:
            counts[("ingest", reason)] += 1
    actual = {(r["stage"], r["reason"]): r["rejects"] for r in jobs.reject_summary(spark, folder).collect()}
    assert actual == dict(counts)


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    folder = tables["odd"]
    expected_store = B.ingest_current(_records(folder))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        actual = [tuple(r) for r in jobs.ingest_topic_batch(spark, folder).collect()]
        lateness = {r["assetId"]: r["max_lag_ms"] for r in jobs.lateness_profile(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    daily_utc = sorted(map(tuple, jobs.daily_symbol_report(spark, folder).collect()))
    assert same_rows(actual, [(k, p, ms, s) for k, (p, ms, s) in expected_store.items()])
    worst = {}
    for reason, t, _raw, append_ms, _ts in B.topic_outcomes(_records(folder)).values():
        if reason is None:
            worst[t[0]] = max(worst.get(t[0], append_ms - t[4]), append_ms - t[4])
    assert lateness == worst
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    try:
        shifted = sorted(map(tuple, jobs.daily_symbol_report(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert same_rows(shifted, daily_utc)


@pytest.mark.parametrize("which", FOLDERS)
def test_feed_gap_report(spark, tables, which):
    folder = tables[which]
    frames = B.read_rows(_t(folder, "feed_frames"), ["seq", "received_at", "frame"])
    types, symbols = B.active_sets(_subs(folder))
    hours = {}
    for r in B.distinct_by(frames, lambda r: r["seq"]):
        outcome, _trade = B.classify_frame(r["frame"], types, symbols)
        ts = r["received_at"]
        ms = calendar.timegm(ts.utctimetuple()) * 1000 + ts.microsecond // 1000
        hour = ms // 3_600_000 * 3_600_000
        counts = hours.setdefault(hour, [0, 0, 0, 0])
        counts[0] += 1
        slot = 1 if outcome == "published" else 3 if outcome == "out_of_scope" else 2
        counts[slot] += 1
    expected = [(h, *c) for h, c in hours.items()]
    actual = [tuple(r) for r in jobs.feed_gap_report(spark, folder).collect()]
    assert same_rows(actual, expected)


@pytest.mark.parametrize("which", FOLDERS)
def test_subscription_coverage(spark, tables, which):
    folder = tables[which]
    frames, subs = _frames(folder), _subs(folder)
    types, symbols = B.active_sets(subs)
    seen = {s: [0, 0, set()] for s in symbols}
    for r in B.distinct_by(frames, lambda r: r["seq"]):
        outcome, trade = B.classify_frame(r["frame"], types, symbols)
        if outcome in ("malformed_json", "out_of_scope"):
            continue
        obj = B.parse_object(r["frame"])
        entry = seen[obj["symbol_id"]]
        entry[0] += 1
        if outcome == "published":
            entry[1] += 1
            if B.instant_millis(trade[2]) is not None:
                entry[2].add(trade[2])
    expected = [(s, a, b, len(c)) for s, (a, b, c) in seen.items()]
    actual = [tuple(r) for r in jobs.subscription_coverage(spark, folder).collect()]
    assert same_rows(actual, expected)


@pytest.mark.parametrize("which", FOLDERS)
def test_traded_volume_check(spark, tables, which):
    folder = tables[which]
    types, symbols = B.active_sets(_subs(folder))
    trades, rows = {}, {}
    for r in sorted(B.distinct_by(_frames(folder), lambda r: r["seq"]), key=lambda r: r["seq"]):
        outcome, trade = B.classify_frame(r["frame"], types, symbols)
        if outcome != "published" or B.instant_millis(trade[2]) is None:
            continue
        uuid = B.parse_object(r["frame"]).get("uuid")
        trades[trade[0], uuid if type(uuid) is str else r["seq"]] = trade[3]
        rows[trade[0], trade[2]] = trade[3]
    expected = []
    for symbol in {s for s, _ in trades}:
        sizes = [[size for (s, _), size in found.items() if s == symbol] for found in (trades, rows)]
        expected.append((symbol, len(sizes[0]), math.fsum(sizes[0]), len(sizes[1]), math.fsum(sizes[1])))
    assert same_rows([tuple(r) for r in jobs.traded_volume_check(spark, folder).collect()], expected)
