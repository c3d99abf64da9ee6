"""Alerts for hosts that stop delivering, over several batches and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

from logtally.streaming import jobs, silence

START = datetime(2024, 3, 1)


def _files(*arrivals):
    # Made-up files of two lines each: (file_id, host, hours after the start).
    return [
        (10 * file_id + n, file_id, n, f"line {n} of {file_id}", f"/logs/input/{file_id}.log", host, START + timedelta(hours=hours))
        for file_id, host, hours in arrivals
        for n in (2, 1)
    ]


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, silence.ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    jobs.run_to_end(silence.start_silent_host_alerts(spark, f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/alerts"))
    rows = silence.silent_host_alerts(spark, f"{folder}/alerts").collect()
    hours = {r: [None if t is None else (t - START) / timedelta(hours=1) for t in (r.silent_from, r.resumed_at)] for r in rows}
    return sorted((r.host, *hours[r], r.last_file_id, r.last_line) for r in rows)


def test_silences_are_raised_once_and_closed_later(spark, scratch):
    first = _deliver(spark, scratch, _files((1, "a", 0), (2, "b", 0), (3, "b", 0), (4, "c", 24)))
    assert first == []  # exactly a day is no silence
    second = _deliver(spark, scratch, _files((5, "c", 25), (6, "a", 25)))
    assert second == [("a", 0, 25, 1, "line 2 of 1"), ("b", 0, None, 3, "line 2 of 3")]
    third = _deliver(spark, scratch, _files((7, "c", 26)))
    assert third == second
    raised = [silence._read(spark, [p]).where("alert").count() for p in silence._records(spark, f"{scratch}/alerts").values()]
    assert sorted(raised) == [0, 0, 2]
    last = _deliver(spark, scratch, _files((8, "b", 60), (9, "b", 90)))
    assert last == [
        ("a", 0, 25, 1, "line 2 of 1"),
        ("a", 25, None, 6, "line 2 of 6"),
        ("b", 0, 60, 3, "line 2 of 3"),
        ("b", 60, 90, 8, "line 2 of 8"),
        ("c", 26, None, 7, "line 2 of 7"),
    ]


def test_a_batch_run_again_repeats_nothing(spark, scratch):
    rows = _files((1, "a", 0), (2, "b", 30))
    once = _deliver(spark, scratch, rows)
    # The progress of the stream is lost after its record was written.
    jobs.run_to_end(silence.start_silent_host_alerts(spark, f"{scratch}/landing", f"{scratch}/fresh", f"{scratch}/alerts"))
    assert once == [("a", 0, None, 1, "line 2 of 1")]
    assert silence.silent_host_alerts(spark, f"{scratch}/alerts").count() == 1
    assert len(silence._records(spark, f"{scratch}/alerts")) == 1
