"""The byte-search message shortcut agrees with each grammar's own message group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logtally.functions import grammar as g

PIECES = [
    "10:00:00.000", " ", "[main]", "[ERROR-watch]", "INFO", "ERROR", "WARN", "DEBUG", "WARNING",
    "info", " - ", "- ", "-", " -", "x", "café", "日志", "\U0001F600", "\u2028", "\u0085", "\t", "] ",
]


def _made_up_lines(count: int, seed: int) -> list[str]:
    # Made-up lines stitched from pieces the grammars react to, terminators included.
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def test_message_group_matches_grammar_group(spark):
    lines = _made_up_lines(3000, 11) + ["a\u2028INFO b - c - d", "INFO a - b\u2029 - c", "10:00:00.000 [m] INFO a - "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    line = F.col("line")
    for grammar, level_index, message_index in (
        (g.LEVEL_LINE, 1, 2),
        (g.TIMED_LINE, 2, 3),
        (g.ERROR_LINE, 2, 3),
    ):
        parsed = df.where(g.group(line, grammar, level_index) != "")
        assert parsed.count() > 0
        differ = parsed.where(g.message_group(line, grammar, message_index) != g.group(line, grammar, message_index))
        assert differ.count() == 0, differ.limit(5).collect()
