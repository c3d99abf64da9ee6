"""Clock and saved-count parsing against plain Python versions of the same rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.sources import saved_counts as saved

_CLOCK = re.compile(r"[ \t]*([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})")


def _python_ms(text: str):
    found = _CLOCK.match(text)
    if not found:
        return None
    h, m, s, f = (int(x) for x in found.groups())
    return h * 3_600_000 + m * 60_000 + s * 1000 + f


def _python_count_line(line: str, kind: str):
    fields = re.split(r"[ \t]+", line.strip(" \t"))
    want = 3 if kind == "by_level" else 2
    if len(fields) != want:
        return None

    def integer(text, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        value = int(text)
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None

    bucket = integer(fields[0], 64)
    count = integer(fields[-1], 32)
    if bucket is None or count is None:
        return None
    return (bucket, fields[1] if kind == "by_level" else None, count)


def _random_clock_texts(rng: random.Random, count: int) -> list[str]:
    texts = []
    for _ in range(count):
        if rng.random() < 0.6:
            fields = [str(rng.randint(0, 10 ** rng.randint(1, 10))) for _ in range(4)]
            lead = rng.choice(["", " ", "\t", "  "])
            tail = rng.choice(["", " [main]", "x", "5"])
            texts.append(f"{lead}{fields[0]}:{fields[1]}:{fields[2]}.{fields[3]}{tail}")
        else:
            texts.append("".join(rng.choice("0123456789:. \t-+x") for _ in range(rng.randint(0, 16))))
    return texts


def _blank(rng: random.Random) -> str:
    return rng.choice([" ", "\t", "  ", " \t"])


def _number(rng: random.Random, digits: int) -> str:
    return rng.choice(["", "+", "-"]) + str(rng.randint(0, 10**digits))


def _random_count_lines(rng: random.Random, count: int) -> list[tuple[str, str]]:
    # Made-up saved count lines, well-formed and malformed.
    rows = []
    for _ in range(count):
        kind = rng.choice(["by_level", "errors"])
        if rng.random() < 0.6:
            parts = [_number(rng, rng.randint(1, 20))]
            if rng.random() < 0.5:
                parts.append(rng.choice(["INFO", "WARN", "x"]))
            parts.append(_number(rng, rng.randint(1, 11)))
            line = rng.choice(["", " ", "\t"]) + "".join(p + _blank(rng) for p in parts[:-1]) + parts[-1]
            rows.append((line + rng.choice(["", " ", "\t "]), kind))
        else:
            rows.append(("".join(rng.choice("0123456789-+ \tINFOa/") for _ in range(rng.randint(0, 20))), kind))
    return rows


def test_ms_of_day_matches_python(spark):
    texts = _random_clock_texts(random.Random(5), 2000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clock.ms_of_day(F.col("t"))).collect()]
    assert got == [_python_ms(t) for t in texts]


def test_count_lines_match_python(spark):
    rows = _random_count_lines(random.Random(6), 2000)
    df = spark.createDataFrame(rows, "line string, kind string")
    parsed = df.select(saved.parse_count_line(F.col("line"), F.col("kind")).alias("c")).collect()
    for (line, kind), row in zip(rows, parsed):
        want = _python_count_line(line, kind)
        got = (row.c.bucket, row.c.level, row.c.match_count) if row.c.accepted else None
        assert got == want, (line, kind)
