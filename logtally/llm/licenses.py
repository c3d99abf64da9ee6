"""Finding license mentions in documents by ordered signature rules.

A signature is a regular expression over a text's plain words, joined by single
spaces. Texts without any of a few stems are passed over; in the others a
signature only runs if its own keywords occur. Where detections overlap, one
that lies inside another gives way, as does the later rule of two on the same
words.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.license_rules import Signature, signatures, stems
from logtally.llm.words import BETWEEN_PLAIN, ascii_lower


_MARK = "\x01"


def spaced_out(text: Column) -> Column:
    """The plain words of ``text`` with one space before, between and after them."""
    words = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_PLAIN, " ")
    return F.concat(F.lit(" "), F.ltrim(F.rtrim(words)), F.lit(" "))


def _places(text: Column, rule: Column) -> Column:
    """Where ``rule`` fits in spaced-out ``text``: an array of (rule, first, end) in words.

    The expression runs twice, once to read the matched words and once to mark
    their beginnings, so positions come from one pass over the words however
    many matches there are.
    """
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    words = F.split(F.regexp_replace(text, pattern, F.lit(_MARK + "$0")), " ")
    starts = F.filter(F.transform(words, lambda w, i: F.when(w.startswith(_MARK), i - 1)), lambda i: i.isNotNull())
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.transform(
        F.arrays_zip(starts.alias("first"), found.alias("words")),
        lambda m: F.struct(
            rule["rule"].alias("rule"),
            m["first"].alias("first"),
            (m["first"] + F.size(F.split(m["words"], " "))).alias("end"),
        ),
    )


def _constant(rows: list[dict], kind: str) -> Column:
    """A constant array, parsed from one text: quicker to plan than thousands of literals."""
    return F.from_json(F.lit(json.dumps(rows)), kind)


def detections(text: Column, rules: Sequence[Signature]) -> Column:
    """All places of all rules in spaced-out ``text``."""
    by_keywords = defaultdict(list)
    for i, r in enumerate(rules):
        by_keywords[r.keyword, r.also].append({"rule": i, "pattern": r.pattern})
    table = _constant(
        [{"keyword": keyword, "also": also, "rules": group} for (keyword, also), group in by_keywords.items()],
        "array<struct<keyword:string,also:string,rules:array<struct<rule:int,pattern:string>>>>",
    )
    stem = functools.reduce(Column.__or__, [text.contains(s) for s in stems(rules)])
    groups = F.filter(table, lambda g: F.contains(text, g["keyword"]) & F.contains(text, g["also"]))
    fitting = F.flatten(F.transform(groups, lambda g: g["rules"]))
    none = F.array().cast("array<struct<rule:int,first:int,end:int>>")
    return F.when(stem, F.flatten(F.transform(fitting, lambda r: _places(text, r)))).otherwise(none)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def license_mentions(docs: DataFrame, rules: Sequence[Signature] | None = None) -> DataFrame:
    """Per document its license labels and where the phrases among the rules stand.

    Returns doc_id, n_words, n_phrases (places of phrases), first_word and
    last_word (the smallest and largest of their positions, null without one),
    phrase_labels, labels (both distinct, sorted, comma-joined, empty without
    any) and score, the certainty of the surest detection that counts, 0
    without one. A null text has no words. Repeated rows each get their own
    result.
    """
    rules = tuple(rules or signatures())
    found = storage.saved(
        docs.select("doc_id", spaced_out(F.col("text")).alias("text")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.when(F.col("text") == "  ", 0)
            .otherwise(F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))) - 1)
            .alias("n_words"),
            detections(F.col("text"), rules).alias("places"),
        ),
        "license_places",
    )
    places = found.where(F.size("places") > 0).select("row", F.inline("places"))
    facts = [{"phrase": r.phrase, "label": r.label, "certainty": r.certainty} for r in rules]
    rule = F.element_at(_constant(facts, "array<struct<phrase:boolean,label:string,certainty:double>>"), F.col("rule") + 1)
    around = (
        Window.partitionBy("row")
        .orderBy("first", F.desc("end"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = places.select(
        "row",
        "first",
        rule["phrase"].alias("phrase"),
        rule["label"].alias("label"),
        rule["certainty"].alias("certainty"),
        F.coalesce(F.max("end").over(around) >= F.col("end"), F.lit(False)).alias("inside"),
    ).where("phrase or not inside")
    first = F.when(F.col("phrase"), F.col("first"))
    per_row = counted.groupBy("row").agg(
        F.count(first).alias("n_phrases"),
        F.min(first).alias("first_word"),
        F.max(first).alias("last_word"),
        _joined(F.when(F.col("phrase"), F.col("label"))).alias("phrase_labels"),
        _joined(F.col("label")).alias("labels"),
        F.max("certainty").alias("score"),
    )
    return found.join(per_row, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
