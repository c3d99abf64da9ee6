"""Incident jobs on small made-up rows, at the borders where they could go wrong."""

from __future__ import annotations

import datetime
import glob
import random
import re

from logtally.plans import incidents, timeline

MINUTE = 60_000
DAY = 24 * 60 * MINUTE
SUMMARY = "line_id long, file_id long, line_no long, line string"


def _dated(spark, hosts):
    first = datetime.date(1970, 1, 1)
    rows = [(i, host, first + datetime.timedelta(days=day)) for i, (host, day) in enumerate(hosts)]
    return spark.createDataFrame(rows, "file_id long, host string, log_date date")


def test_sessions_cross_midnight_and_files_and_end_after_the_gap(spark):
    dated = _dated(spark, [("a", 0), ("a", 1), ("b", 0)])
    made_up = [
        (1, 0, "23:59:30.000 [t] ERROR x - disk 1 full"),
        (1, 0, "23:59:30.000 [t] ERROR x - disk 1 full"),  # delivered twice
        (2, 1, "00:00:30.000 [t] ERROR x - disk 2 full"),
        (3, 1, "00:01:30.000 [t] ERROR x - net down"),
        (4, 1, "00:02:30.001 [t] ERROR x - b"),
        (5, 1, "00:02:30.001 [t] ERROR x - a"),
        (6, 2, "24:00:00.000 [t] ERROR x - "),
        (7, 2, "no time [t] ERROR x - lost"),
        (8, 9, "00:00:00.000 [t] ERROR x - no date"),
    ]
    lines = spark.createDataFrame([(i, f, i, text) for i, f, text in made_up], SUMMARY)
    found = incidents.error_sessions(incidents.error_summaries(lines, dated)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", DAY - 30_000, DAY + 90_000, 3, "disk # full"),
        ("a", DAY + 150_001, DAY + 150_001, 2, "a"),
        ("b", DAY, DAY, 1, ""),
    ]


def test_meetings_equal_all_pairs(spark):
    rng = random.Random(5)
    sessions = []
    for host in "abcd":
        at = rng.randrange(5) * MINUTE
        for _ in range(25):
            end = at + rng.choice([0, 0, 1, MINUTE, 90 * MINUTE])
            sessions.append((host, at, end))
            at = end + rng.choice([MINUTE + 1, 2 * MINUTE, 45 * MINUTE])
    df = spark.createDataFrame(sessions, "host string, start_ms long, end_ms long")
    want = {}
    for a, a_start, a_end in sessions:
        for b, b_start, b_end in sessions:
            if a < b and a_start <= b_end + MINUTE and b_start <= a_end + MINUTE:
                counts = want.setdefault((a, b), [0, 0, 0])
                counts[0] += 1
                counts[1] += a_start < b_start
                counts[2] += b_start < a_start
    got = incidents.cross_host_bursts(df).collect()
    assert {(r.host_a, r.host_b): [r.meetings, r.a_first, r.b_first] for r in got} == want
    assert all(r.a_sessions == r.b_sessions == 25 for r in got)


def test_transitions_run_on_across_blocks(spark):
    rng = random.Random(3)
    made_up = [(i, i % 2, i // 2, f"x [t{rng.randrange(3)}] INFO l - {rng.choice('aaaaab')}") for i in range(400)]
    lines = spark.createDataFrame(made_up, SUMMARY)

    def transitions(block_lines):
        records = incidents.thread_records(lines, block_lines)
        return sorted(map(tuple, incidents.rare_message_transitions(records, percent=100).collect()))

    whole = transitions(1_000)
    assert sum(r[4] for r in whole) == 400 - 6
    assert transitions(7) == transitions(1) == whole


def test_timeline_carries_clocks_over_blocks_and_reads_in_order(spark, scratch):
    dated = _dated(spark, [("b", 1), ("a", 0)])
    made_up = [
        (1, 0, 1, "no clock yet"),
        (2, 0, 2, "00:00:05.000 [t] INFO l - x"),
        (3, 0, 90, "\tat trace"),
        (3, 0, 90, "\tat trace"),
        (4, 0, 91, ""),
        (5, 1, 1, "24:00:05.000 [t] INFO l - x"),
        (6, 1, 2, "00:00:01.000 went back"),
        (7, 5, 1, "00:00:00.000 no date"),
    ]
    lines = spark.createDataFrame(made_up, SUMMARY)
    found = timeline.write_timeline(spark, lines, dated, f"{scratch}/table", f"{scratch}/text").collect()
    assert [(r.position, r.line_id, r.at_ms - DAY) for r in sorted(found)] == [
        (1, 6, 1_000 - DAY), (2, 1, 0), (3, 2, 5_000), (4, 3, 5_000), (5, 4, 5_000), (6, 5, 5_000),
    ]
    texts = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{scratch}/text/part-*")))
    assert [t.split("\t")[0] for t in texts.splitlines()] == list("123456")
    short = timeline.with_last_clock(lines.where("file_id = 0").distinct(), block_lines=10)
    assert {r.line_id: r.ms_of_day for r in short.collect()} == {1: 0, 2: 5_000, 3: 5_000, 4: 5_000}
    moved = re.findall(r"Exchange (\w+)\((.*)", timeline.in_order(lines, dated)._jdf.queryExecution().executedPlan().toString())
    assert [kind for kind, _ in moved].count("rangepartitioning") == 1
    assert not any(re.search(r"\bline#", keys) for _, keys in moved)
