"""Secret scanning with a trigram index.

Each rule's regular expression gives a Boolean query over trigrams.  An
inverted index lists the documents of every trigram that some query names;
the lists are intersected, and only the documents left are searched with the
expression itself.  Rules without a mandatory trigram search all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.spans import by_start, find_spans, no_spans
from fjallstat.llm.trigrams import trigram_query
from fjallstat.session import new_folder


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern and, if given, the least length of the pattern's last group.

    The pattern is valid for Java and Python alike.  Matches whose last group
    is shorter are dropped after matching, so they still end other matches.
    """

    kind: str
    pattern: str
    least_value: int = 0


#: Keyword assignments, cloud access keys and long hexadecimal strings.
GENERAL_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)

#: Secrets with a form of their own, as their issuers document them.
ISSUED_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

DEFAULT_RULES = GENERAL_RULES + ISSUED_RULES


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index for some trigrams: (trigram, doc_id) for each document that holds it in any case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered")).where("lowered IS NOT NULL")
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document fulfils, one row for each document with any."""
    terms = [
        (rule.kind, number, len(query), trigram)
        for rule in rules
        for number, query in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(query)
    ]
    # As many rows as the rules have trigrams, whatever the number of documents.
    queries = F.broadcast(index.sparkSession.createDataFrame(terms, "kind string, query int, terms int, trigram string"))
    held = index.join(queries, "trigram").groupBy("doc_id", "kind", "query", "terms").agg(F.count_distinct("trigram").alias("n"))
    return held.where("n = terms").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
    """The documents with their secrets: array<struct<start, end, kind, hit>>, by start and then rule.

    Start and end count code points from 0, the end exclusive.  Spans of
    different rules may overlap.  Null texts have none.  A column of `docs`
    named secrets is replaced, the others are kept, and every row stays.

    The candidates are written and read again, so that Spark knows their size
    when it joins them to the documents.  Rows that share a doc_id, or have
    none, share their candidate rules, which costs time but changes nothing.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = [rule for rule in rules if queries[rule.kind]]
    trigrams = sorted({t for rule in indexed for query in queries[rule.kind] for t in query})
    folder = new_folder(docs.sparkSession, "secret-candidates")
    candidates(trigram_index(docs, trigrams), indexed).write.parquet(folder)
    chosen = docs.sparkSession.read.parquet(folder).select(F.col("doc_id").alias("candidate_id"), "kinds")

    kept = [c for c in docs.columns if c.lower() != "secrets"]
    rows = docs.select(F.struct(*kept).alias("document"), "doc_id", "text")
    rows = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    found = [
        F.when(F.array_contains("kinds", rule.kind), _matches(rule)).otherwise(no_spans()) if rule in indexed else _matches(rule)
        for rule in rules
    ]
    secrets = F.coalesce(F.concat(*found), no_spans())
    return rows.select("document.*", by_start(secrets, [rule.kind for rule in rules]).alias("secrets"))


def _matches(rule: SecretRule) -> Column:
    spans = find_spans(F.coalesce("text", F.lit("")), rule.kind, rule.pattern)
    if not rule.least_value:
        return spans
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s["hit"], f"^{rule.pattern}$", 1)) >= rule.least_value)
