"""Scan texts for licences with ordered signature rules, in plain Spark SQL functions.

For each text, in this order:

1. *Gate.* Texts without any licence vocabulary are done.
2. *Keywords.* A rule's pattern runs only if the text contains the rule's keyword.
3. *Detections.* Every match is an interval of characters with a label and a level.
4. *Suppression.* A detection inside another one of the same or a higher level is dropped.

A null text counts as empty: no words, no detections.  Rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm.license_rules import GRANT, MENTION, NAME, TAG, TEXT, Rule, signature_rules

# A character of a word, and the ASCII characters between words.
WORD_CHAR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# White space other than a single blank; keywords are looked up in texts that have none of it.
WRAPPED = r"[\t\n\x0B\f\r]\s*| \s+"

# Every pattern needs one of these (lower case), so other texts skip the rules altogether.
GATE = ("licen", "permission", "redistribut", "public domain", "public-domain", "creativecommons",
        "creative commons", "free software", "rights reserved", "confidential", "cc0", "cc by", "cc-by",
        "gpl", "bsd", "apache", "mit-0", "cecill", "mulan", "source code form", "mozilla", "eclipse",
        "boost", "advertising materials", "historical", "as-is", "endorse")

SCORES = {TAG: 1.0, TEXT: 1.0, GRANT: 0.9, NAME: 0.7, MENTION: 0.5}


def phrase_rule(label: str, phrase: str) -> Rule:
    """A plain mention: the phrase's words side by side, whatever stands between them."""
    words = phrase.split()
    return Rule(label, words[-1], f"(?i)(?<!{WORD_CHAR})" + BETWEEN.join(words) + f"(?!{WORD_CHAR})", MENTION)


MENTIONS = (phrase_rule("mit", "mit license"), phrase_rule("apache", "apache license"),
            phrase_rule("gpl", "general public license"))


def _rule_array(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    return F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                              F.lit(r.pattern).alias("pattern"), F.lit(r.level).alias("level")) for r in rules))


def _matches(text: Column, rule: Column) -> Column:
    """Intervals of all matches of one rule: the text between matches gives their positions."""
    pieces = F.arrays_zip(F.split(text, rule["pattern"]).alias("gap"),
                          F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<start:int,end:int,level:int,label:string>>)").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), rule["level"].alias("level"),
                               rule["label"].alias("label")))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], one)).alias("found"))

    return F.aggregate(pieces, start, step, lambda state: state["found"])


def detections(text: Column, lowered: Column, rules: list[Rule] | tuple[Rule, ...]) -> Column:
    """All intervals that the rules match in a text, as an array of structs."""
    possible = F.filter(_rule_array(rules), lambda r: F.contains(lowered, r["keyword"]))
    return F.flatten(F.transform(possible, lambda r: _matches(text, r)))


def suppress(found: Column) -> Column:
    """Drop detections that lie within one of the same or a higher level.

    In order of start, then length and level, whatever covers a detection comes before
    it.  So one pass suffices that remembers, per level, how far detections of at least
    that level have reached.
    """
    levels = sorted(SCORES)
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("minus_end"), (-d["level"]).alias("minus_level"),
        d["label"].alias("label"))))
    start = F.struct(*(F.lit(0).alias(f"reach{k}") for k in levels), F.expr(
        "cast(array() as array<struct<start:int,end:int,level:int,label:string>>)").alias("kept"))

    def step(state: Column, d: Column) -> Column:
        end, level = -d["minus_end"], -d["minus_level"]
        reach = reduce(lambda rest, k: F.when(level == k, state[f"reach{k}"]).otherwise(rest), levels, F.lit(0))
        one = F.array(F.struct(d["start"].alias("start"), end.alias("end"), level.alias("level"),
                               d["label"].alias("label")))
        return F.struct(*(F.when(level >= k, F.greatest(state[f"reach{k}"], end)).otherwise(state[f"reach{k}"])
                          .alias(f"reach{k}") for k in levels),
                        F.when(reach >= end, state["kept"]).otherwise(F.concat(state["kept"], one)).alias("kept"))

    return F.aggregate(ordered, start, step, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """doc_id, text, its plain ``mentions`` and the ``licenses`` left after suppression."""
    text, lowered = F.col("text"), F.col("lowered")
    gate = reduce(Column.__or__, (F.contains(lowered, F.lit(word)) for word in GATE))
    none = F.expr("cast(array() as array<struct<start:int,end:int,level:int,label:string>>)")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("lowered", F.regexp_replace(F.lower("text"), WRAPPED, " "))
            .withColumn("found", F.when(gate, detections(text, lowered, rules or signature_rules())).otherwise(none))
            .withColumn("mentions", F.when(F.contains(lowered, F.lit("license")), detections(text, lowered, MENTIONS))
                        .otherwise(none))
            .select("doc_id", "text", "mentions", suppress(F.col("found")).alias("licenses")))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in every document, with the places of plain mentions."""
    scanned = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    starts = F.transform("mentions", lambda d: d["start"])
    word = F.lit(WORD_CHAR + "+")

    def words_before(start: Column) -> Column:
        return F.when(F.size("mentions") > 0, F.regexp_count(F.expr("text").substr(F.lit(1), start), word)).cast("long")

    def names(*columns: str) -> Column:
        labels = [F.transform(c, lambda d: d["label"]) for c in columns]
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    score = F.array_max(F.transform(F.concat("mentions", "licenses"), lambda d: reduce(
        lambda rest, k: F.when(d["level"] == k, F.lit(SCORES[k])).otherwise(rest), SCORES, F.lit(0.0))))
    return scanned.select(
        "doc_id",
        F.regexp_count("text", word).cast("long").alias("n_words"),
        F.size("mentions").cast("long").alias("n_base"),
        words_before(F.array_min(starts)).alias("first_word"),
        words_before(F.array_max(starts)).alias("last_word"),
        names("mentions").alias("base_labels"),
        names("mentions", "licenses").alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        F.size("licenses").cast("long").alias("n_detections"))
