"""Line grammars: regular expressions that split a raw log line into fields.

Lines follow the Logback layout ``HH:mm:ss.SSS [thread] LEVEL logger - message``.
Three grammars coexist on purpose. They disagree on some lines (a level word in
a thread name, a message that quotes a second header) and each report is
defined by its own grammar, so merging them would change report results.

All matching is Java regular-expression ``find()`` semantics, which is what
Spark's ``rlike`` and ``regexp_extract`` use, so every expression here runs in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern the reports search messages for unless told otherwise: five or
# more consecutive letter-digit triples.
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# The four level words the grammars accept, in the order they are tried.
LEVEL_WORDS = ("INFO", "ERROR", "WARN", "DEBUG")

# Timed grammar: groups are time text, level and message.
#   (.*) \[.*\] (INFO|ERROR|WARN|DEBUG).*- (.*)
# Error grammar: the same with ERROR as the only level word.
#   (.*) \[.*\] (ERROR).*- (.*)
# Both are searched unanchored. A leading `(.*)` can absorb any prefix of its
# line segment, so the first match always starts where a line segment starts;
# the `(?m)^` prefix says exactly that and spares the engine a retry at every
# offset of a line that does not match. Groups are unchanged, also on lines
# holding U+2028 or U+0085, which `.` does not cross.
TIMED_LINE = r"(?m)^(.*) \[.*\] (INFO|ERROR|WARN|DEBUG).*- (.*)"
ERROR_LINE = r"(?m)^(.*) \[.*\] (ERROR).*- (.*)"
# The timed grammar with the bracketed thread as group 2.
THREAD_LINE = r"(?m)^(.*) (\[.*\]) (INFO|ERROR|WARN|DEBUG).*- (.*)"

# Level-only grammar: groups are level and message. The level is the first
# level word anywhere in the line, the message the text after the last "- ".
LEVEL_LINE = r"(INFO|ERROR|WARN|DEBUG).*- (.*)"

# A stack-trace continuation: blanks, then "at ".
CONTINUATION_LINE = r"^[ \t]+at "
# Continuations as the unparsed-line quarantine names them: also "Caused by".
TRACE_OR_CAUSE_LINE = r"^[ \t]+(at |Caused by)"
# Anchors use \z (the very end): Java's $ also matches before a trailing
# line terminator, which would make " \u2028" look blank.
BLANK_LINE = r"^[ \t]*\z"
# Characters that end a line segment for Java's "." and "^" in multi-line mode.
LINE_TERMINATORS = ("\n", "\r", "\u0085", "\u2028", "\u2029")


def group(line: Column, grammar: str, index: int) -> Column:
    """Group ``index`` of the first match of ``grammar`` in ``line``; '' when none."""
    return F.regexp_extract(line, grammar, index)


def has_line_terminator(line: Column) -> Column:
    """True when ``line`` holds a character that ends a line segment (byte search, no regex)."""
    found = F.lit(False)
    for terminator in LINE_TERMINATORS:
        found = found | line.contains(terminator)
    return found


def message_group(line: Column, grammar: str, index: int) -> Column:
    """The message group of ``grammar`` for a line the grammar parses.

    Every grammar ends in ``.*- (.*)``: the greedy ``.*`` settles on the last
    "- " of the line segment, and that one always follows the level word. On
    a line without line terminators the message is therefore the text after
    the line's last "- ", a byte search that needs no regex run; other lines
    take the grammar's group.
    """
    after_last_dash = F.substring_index(line, "- ", -1)
    return F.when(has_line_terminator(line), group(line, grammar, index)).otherwise(after_last_dash)


def level_reading(line: Column) -> Column:
    """Level found by the level-only grammar, or NULL when it does not parse."""
    found = group(line, LEVEL_LINE, 1)
    return F.when(found != "", found)


def timed_level_reading(line: Column) -> Column:
    """Level found by the timed grammar, or NULL when it does not parse."""
    found = group(line, TIMED_LINE, 2)
    return F.when(found != "", found)


def contains_pattern(text: Column, pattern: str) -> Column:
    """True when ``pattern`` (Java syntax) is found anywhere in ``text``."""
    return text.rlike(pattern)
