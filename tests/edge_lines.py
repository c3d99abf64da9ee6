"""Hand-made log lines covering the grammars' edge cases, with expected readings.

All lines are made up for the tests. K is a 15-character run that matches the
default pattern.
"""

K = "ae0bf1cg2A5fZ9w"

# (line, timed level, error-grammar level, level-only level); None = dropped.
EDGE_LINES = [
    (f"10:46:52.000 [main] INFO  app.A - {K}", "INFO", None, "INFO"),
    (f"10:46:53.999 [main] INFO  app.A - {K} {K}", "INFO", None, "INFO"),
    (f"10:46:54.000 [main] ERROR app.A - xx{K}", "ERROR", "ERROR", "ERROR"),
    (f"10:46:55.500 [main] ERROR app.A - {K}", "ERROR", "ERROR", "ERROR"),
    (f"11:46:54.000 [main] ERROR app.A - {K}", "ERROR", "ERROR", "ERROR"),
    ("10:46:52.100 [main] WARN  app.A - ae0bf1cg2A5f", "WARN", None, "WARN"),
    (f"10:46:52.200 [main] WARN  app.A - {K} - done", "WARN", None, "WARN"),
    (f"10:46:52.300 [ERROR-watch] DEBUG app.A - {K}", "DEBUG", None, "ERROR"),
    (f"10:46:52.400 [main] TRACE app.A - {K}", None, None, None),
    ("    at app.Svc.run(Svc.java:42)", None, None, None),
    (f"10:46:56.000 [main] ERROR app.A - fwd [relay] INFO up - {K}", "INFO", "ERROR", "ERROR"),
    (f"10:46:58.5 [main] WARNING app.A - {K}\U0001F600", "WARN", None, "WARN"),
    (f"25:61:00.000 [main] DEBUG app.A - {K}", "DEBUG", None, "DEBUG"),
    (f"INFO boot - {K}yyyyyyyyyyyyyyyyyyyy", None, None, "INFO"),
    ("10:46:52.500 [main] INFO  app.A - ", "INFO", None, "INFO"),
    (f"10:46:52.600 [main] info  app.A - {K}", None, None, None),
    ("", None, None, None),
    (f"2024-01-01 10:46:52.000 [main] ERROR app.A - {K}", "ERROR", "ERROR", "ERROR"),
]

BAD_TIME_LINE = 17


def edge_frame(spark, with_bad_time: bool = True):
    rows = [
        (i + 1, 1, i + 1, line)
        for i, (line, *_levels) in enumerate(EDGE_LINES)
        if with_bad_time or i != BAD_TIME_LINE
    ]
    return spark.createDataFrame(rows, "line_id long, file_id long, line_no long, line string")
