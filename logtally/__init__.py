"""logtally: log analytics reports on Spark.

Turns application log lines into tables and reports: how many messages hold a
regular expression per time interval and level, which intervals hold the most
matching errors, how many messages each level has, and how long the longest
matching message of each level is; plus quarantines, saved-count reloads,
profiles, sweeps and streaming versions. Every step is a DataFrame transform
of built-in Spark expressions.
"""
