"""Credentials in texts, found through a trigram inverted index.

Every rule is a regular expression.  From it follows a Boolean trigram query that each of its matches satisfies: clauses
that must all hold, each an "or" of strings whose trigrams must all occur.  The index lists, for each trigram that any
rule needs, the documents that hold it.  Intersecting these lists gives a rule's candidates, and only they are searched
with the expression.  Rules without mandatory trigrams, such as long hexadecimal runs, search every document.

All of it is DataFrame operations.  Null and empty texts hold no secrets.  Lists of documents are intersected by document, so
a trigram that very many documents share is no hot key.  Repeated rows get equal results.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as expressions
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; the whole match is the secret's span."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
_MOST_STRINGS = 64


def _product(parts: list[set[str] | None]) -> set[str] | None:
    joined = {""}
    for part in parts:
        joined = None if part is None or joined is None else {a + b for a in joined for b in part}
        if joined is None or len(joined) > _MOST_STRINGS:
            return None
    return joined


def _strings(kind: object, value: object) -> set[str] | None:
    """All lower-cased strings that one part of an expression can match, or None if it has no short list."""
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is kinds.SUBPATTERN:
        return _product([_strings(*part) for part in value[3]])
    if kind is kinds.BRANCH:
        branches = [_product([_strings(*part) for part in branch]) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is kinds.MAX_REPEAT and value[1] <= 5:
        once = _product([_strings(*part) for part in value[2]])
        counts = [_product([once] * n) for n in range(value[0], value[1] + 1)]
        return None if None in counts else set().union(*counts)
    return None


def _parts(tree: object) -> list[set[str] | None]:
    """String lists of the parts that every match goes through, in order."""
    found = []
    for kind, value in tree:
        strings = _strings(kind, value)
        found += _parts(value[3]) if strings is None and kind is kinds.SUBPATTERN else [strings]
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses of alternatives of lower-cased trigrams; empty if no trigram is mandatory.

    A text with a match satisfies every clause: it holds all trigrams of one of the clause's alternatives.
    """
    runs: list[set[str]] = [{""}]
    for part in _parts(expressions.parse(pattern)):
        joined = _product([runs[-1], part])
        if joined is None:
            runs.append(part or {""})
        else:
            runs[-1] = joined
    clauses = []
    for run in runs:
        grams = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in run}
        if frozenset() not in grams:
            clauses.append(sorted((g for g in grams if not any(other < g for other in grams)), key=sorted))
    return clauses


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given lower-cased trigrams: (trigram, doc_id), once for each document row."""
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    found = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(found).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Kinds of secrets that each document may hold, by its trigrams: (doc_id, kinds)."""
    wanted = [(t, rule.kind, c, a, len(grams), len(clauses)) for rule in rules for clauses in [trigram_query(rule.pattern)] for c, clause in enumerate(clauses) for a, grams in enumerate(clause) for t in grams]
    names = ("trigram", "kind", "clause", "alternative", "grams", "clauses")
    query = documents.sparkSession.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, w, strict=True)]) for w in wanted])))
    return (
        trigram_postings(documents, sorted({w[0] for w in wanted})).join(F.broadcast(query), "trigram")
        .groupBy("doc_id", "kind", "clause", "alternative", "grams", "clauses").agg(F.count_distinct("trigram").alias("held")).where("held = grams")
        .groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("held")).where("held = clauses")
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, matches: Column, kept: Column, order: int) -> Column:
    """Start and end, in characters, of the matches that are long enough."""
    gaps = F.split(text, rule.pattern)
    lengths = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("match"), F.transform(kept, F.length).alias("kept"))
    start = lambda done: F.element_at(done, -1)["end"]
    step = lambda done, x: F.concat(done, F.array(F.struct(
        (start(done) + x["gap"]).cast("long").alias("start"), F.lit(order).alias("order"),
        (start(done) + x["gap"] + F.coalesce(x["match"], F.lit(0))).cast("long").alias("end"),
        F.lit(rule.kind).alias("kind"), F.coalesce(x["kept"] >= rule.least, F.lit(False)).alias("long_enough"),
    )))
    first = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(order).alias("order"), F.lit(0).cast("long").alias("end"), F.lit(rule.kind).alias("kind"), F.lit(False).alias("long_enough")))
    return F.filter(F.aggregate(lengths, first, step), lambda s: s["long_enough"])


def with_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document row as the struct ``document``, with ``secrets``: spans of all kinds in order of start.

    A span has start, order (of its rule), end (exclusive) and kind; positions count characters.  Matches are
    leftmost and non-overlapping for each rule, and too short ones are dropped afterwards.
    """
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = documents.select(F.struct("*").alias("document")).join(candidates(documents, indexed).withColumnRenamed("doc_id", "candidate"), F.col("document.doc_id").eqNullSafe(F.col("candidate")), "left")
    text, none = F.coalesce("document.text", F.lit("")), F.array().cast("array<string>")
    searched = lambda rule, group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    may_hold = lambda rule: F.array_contains("kinds", rule.kind) if rule in indexed else F.lit(True)
    found = found.select("document", *[F.when(may_hold(r), searched(r, 0)).otherwise(none).alias(r.kind) for r in rules])
    spans = [
        F.when(F.size(r.kind) > 0, _spans(text, r, F.col(r.kind), searched(r, r.group) if r.group else F.col(r.kind), k))
        for k, r in enumerate(rules)
    ]
    return found.select("document", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("secrets"))


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; overlapping secrets share one. Other columns stay as they are."""
    text = F.col("document.text")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    step = lambda done, s: F.when(s["end"] <= done["end"], done).otherwise(F.struct(
        F.concat(done["text"], F.when((s["start"] >= done["end"]) , F.concat(F.substring(text, (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")), F.lit(mask))).otherwise("")).alias("text"),
        s["end"].alias("end"),
    ))
    cleaned = F.aggregate("secrets", start, step, lambda done: F.concat(done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text))))
    cleaned = F.when(F.size("secrets") > 0, cleaned).otherwise(text)
    return with_secrets(documents, rules).select("document", cleaned.alias("clean")).select(*[F.col("clean").alias("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])
