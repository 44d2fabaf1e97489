"""Personal data: fixed forms, and terms that give them away.

E-mail and IP addresses, payment cards and phone numbers are found by their
form.  These are the protected entities.  A word in the same document can reveal
an entity even when the entity itself is removed, such as a rare name in letters
with a phone number.  How much it reveals is measured on the whole corpus: the
pointwise mutual information of term and entity as a share of the entity's
information content.  Terms at or above the disclosure threshold are spans too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.spans import by_kind, find_spans, no_spans
from fjallstat.llm.term_groups import groups_of_alike
from fjallstat.session import new_folder

KINDS = ["email", "ip", "card", "phone", "term"]

#: The patterns begin only where a run of their characters begins, or where the last match ended, so that
#: the search time grows with the length of a text and not with its square.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_BYTE = r"0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
_TERM = r"\p{L}{3,}"


def entity_spans(text: Column) -> Column:
    """E-mail and IP addresses, cards and phone numbers of a text, by kind and start."""
    text = F.coalesce(text, F.lit(""))
    phones = F.filter(
        find_spans(text, "phone", PHONE), lambda s: F.length(F.regexp_replace(s["hit"], "[^0-9]", "")).between(9, 15)
    )
    return F.concat(
        F.when(F.contains(text, F.lit("@")), find_spans(text, "email", EMAIL)).otherwise(no_spans()),
        F.filter(find_spans(text, "ip", IP), lambda s: F.regexp_like(s["hit"], F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))),
        F.filter(find_spans(text, "card", CARD), lambda s: F.call_function("luhn_check", F.regexp_replace(s["hit"], "[^0-9]", ""))),
        F.when(F.contains(text, F.lit("+")), phones).otherwise(no_spans()),
    )


def revealing_terms(docs: DataFrame, threshold: float = 0.75, least_contexts: int = 3) -> DataFrame:
    """Terms that reveal an entity, with the entity: (entity, term, disclosure).

    disclosure is log(p(t, e) / (p(t) p(e))) / log(1 / p(e)), where each p is
    a share of all documents: 1 if the term occurs with the entity alone, 0
    if it occurs independently.  Terms are runs of three letters or more
    outside the entities, in lower case, anywhere in a document.

    Copies and near copies of one text prove nothing about a term.  So the
    documents that hold it with the entity must belong to `least_contexts`
    different groups of texts alike (see term_groups).

    Only terms that can reach the threshold are paired with an entity: even a
    term that stands in all its documents can't when too many others hold it.
    """
    spark = docs.sparkSession
    worded = docs.select("text", entity_spans(F.col("text")).alias("spans")).select(
        F.array_distinct(F.transform("spans", lambda s: s["hit"])).alias("entities"),
        _terms(F.col("text"), F.col("spans")).alias("terms"),
    )
    folder = new_folder(spark, "entity-documents")
    worded.where(F.size("entities") > 0).withColumn("text_key", F.xxhash64("terms")).write.parquet(folder)
    held = spark.read.parquet(folder)
    documents = F.lit(docs.count())

    holders = held.select("text_key", F.explode("entities").alias("entity")).groupBy("entity", "text_key").agg(F.count("*").alias("documents"))
    entities = holders.groupBy("entity").agg(F.sum("documents").alias("with_entity"), F.count("*").alias("texts"))
    holders = holders.join(entities.where(F.col("texts") >= least_contexts).drop("texts"), "entity").checkpoint()
    texts = held.join(holders.select("text_key").distinct(), "text_key", "left_semi").select("text_key", "terms")
    texts = texts.dropDuplicates(["text_key"]).checkpoint()
    holders = holders.join(groups_of_alike(texts), "text_key").checkpoint()
    spread = holders.groupBy("entity").agg(F.countDistinct("context").alias("contexts")).where(F.col("contexts") >= least_contexts)
    # Beyond this number of documents a term misses the threshold; a little is added for rounding.
    most = F.col("with_entity") * F.pow(documents / F.col("with_entity"), F.lit(1 - threshold)) * (1 + 1e-9)
    holders = holders.join(spread.select("entity"), "entity").withColumn("most", most)

    counted = worded.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    in_texts = texts.select("text_key", F.explode(F.array_distinct("terms")).alias("term")).join(counted, "term")
    in_texts = in_texts.withColumnRenamed("text_key", "in_text")
    together = (
        holders.join(in_texts, (F.col("text_key") == F.col("in_text")) & (F.col("with_term") <= F.col("most")))
        .groupBy("entity", "with_entity", "term", "with_term", "context")
        .agg(F.sum("documents").alias("documents"))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("documents").alias("together"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= least_contexts)
    )
    # An entity in every document has no information that a term could reveal.
    information = F.nullif(F.log(documents / F.col("with_entity")), F.lit(0.0))
    mutual = information + F.log(F.col("together") / F.col("with_term"))
    return together.select("entity", "term", (mutual / information).alias("disclosure")).where(F.col("disclosure") >= threshold)


def _terms(text: Column, spans: Column) -> Column:
    """The terms of a text outside the spans, in order and in lower case."""
    left = F.when(F.size(spans) > 0, _replaced(text, spans, lambda s: F.lit(" "))).otherwise(text)
    return F.regexp_extract_all(F.lower(left), F.lit(_TERM), F.lit(0))


def find_personal_data(docs: DataFrame, threshold: float = 0.75, least_contexts: int = 3) -> DataFrame:
    """The documents with their personal data: array<struct<start, end, kind, hit>>, by kind and start.

    Start and end count code points from 0, the end exclusive.  A term is
    marked wherever it stands as a word of its own in a document that holds
    the entity it reveals.  Documents without an entity have no spans, and
    neither have null texts.  A column of `docs` named personal is replaced,
    the others are kept, and every row stays.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "revealing-terms")
    revealing_terms(docs, threshold, least_contexts).groupBy("entity").agg(
        F.concat_ws("|", F.sort_array(F.collect_set("term"))).alias("terms")
    ).write.parquet(f"{folder}/by-entity")
    terms = spark.read.parquet(f"{folder}/by-entity")
    hits = F.array_distinct(F.transform(entity_spans(F.col("text")), lambda s: s["hit"]))
    holders = docs.select(F.xxhash64("text").alias("text_key"), F.explode(hits).alias("entity"))
    holders.join(terms, "entity").groupBy("text_key").agg(F.concat_ws("|", F.collect_set("terms")).alias("terms")).write.parquet(
        f"{folder}/by-text"
    )
    holders = spark.read.parquet(f"{folder}/by-text")

    kept = [c for c in docs.columns if c.lower() != "personal"]
    rows = docs.select(F.struct(*kept).alias("document"), F.xxhash64("text").alias("text_key"), "text")
    rows = rows.join(holders, "text_key", "left").withColumn("entities", entity_spans(F.col("text")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "terms", F.lit(r")(?!\p{L})"))
    held = F.col("terms").isNotNull() & (F.size("entities") > 0)
    marked = F.when(held, find_spans(F.col("text"), "term", pattern)).otherwise(no_spans())
    return rows.select("document.*", by_kind(F.concat("entities", marked), KINDS).alias("personal"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities generalised to their kind, such as [email], and revealing terms removed.

    Of overlapping spans the first counts, and of those that begin together the longest.
    """
    return _replaced(text, spans, lambda s: F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))


def _replaced(text: Column, spans: Column, shown: Callable[[Column], Column]) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        after = F.struct((-s["end"]).alias("at"), F.concat(state["text"], before, shown(s)).alias("text"))
        return F.when(s["start"] >= state["at"], after).otherwise(state)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(ordered, begin, replace, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
