"""Stack-trace attachment against a brute-force walk of each file."""

from __future__ import annotations

import random

import pytest

from logtally.operators.traces import attach_stack_traces


def _brute_force(rows):
    import re

    level_re = re.compile(r"(INFO|ERROR|WARN|DEBUG)[^\n\r\x85\u2028\u2029]*- ")
    distinct = {r[0]: r for r in rows}
    by_file = {}
    for line_id, file_id, line_no, line in distinct.values():
        by_file.setdefault(file_id, []).append((line_no, line_id, line))
    counts = {}
    for file_id, items in by_file.items():
        owner = None
        for line_no, line_id, line in sorted(items):
            if re.match(r"[ \t]+at ", line) and owner is not None:
                counts[owner] = counts.get(owner, 0) + 1
            found = level_re.search(line)
            if found:
                owner = (line_id, file_id, line_no, found.group(1))
    return sorted((*k, v) for k, v in counts.items())


def _made_up_file(rng, file_id, start_id, n):
    # Made-up lines: records, trace lines, blanks and other noise, with gaps in line_no.
    kinds = [
        "10:00:00.000 [main] INFO  a.B - ok",
        "10:00:00.000 [main] ERROR a.B - boom",
        "\tat a.B.run(B.java:1)",
        "    at a.C.call(C.java:2)",
        "",
        "10:00:00.000 [main] TRACE a.B - noise",
        "Caused by: x",
    ]
    rows, line_no = [], 0
    for i in range(n):
        line_no += rng.choice([1, 1, 1, 3])
        rows.append((start_id + i, file_id, line_no, rng.choice(kinds)))
    return rows


@pytest.mark.parametrize("block_lines", [1, 4, 1 << 16])
def test_matches_brute_force(spark, block_lines):
    rng = random.Random(7)
    rows = []
    for file_id in range(1, 5):
        rows += _made_up_file(rng, file_id, file_id * 1000, rng.randint(0, 60))
    rows += rng.sample(rows, 10)  # re-delivered copies
    df = spark.createDataFrame(rows, "line_id long, file_id long, line_no long, line string")
    got = sorted(map(tuple, attach_stack_traces(df, block_lines).collect()))
    assert got == _brute_force(rows)


def test_traces_before_first_record_belong_to_none(spark):
    rows = [
        (1, 1, 1, "\tat x.Y(Y.java:1)"),
        (2, 1, 2, "10:00:00.000 [m] WARN a - w"),
        (3, 1, 3, "\tat x.Y(Y.java:1)"),
        (4, 1, 4, "\tat x.Y(Y.java:2)"),
        (4, 1, 4, "\tat x.Y(Y.java:2)"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_id long, line_no long, line string")
    assert [tuple(r) for r in attach_stack_traces(df, 2).collect()] == [(2, 1, 2, "WARN", 2)]
