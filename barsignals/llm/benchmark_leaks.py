"""Benchmark passages in training documents, found with a distributed positional inverted index.

The index holds postings (term, document, position) of the training texts. A benchmark phrase is looked up from its
rarest terms: their lists, each shifted back by the term's place in the phrase, are intersected, and what is left is
compared word by word. Only terms that some phrase is looked up by are stored, since no other list is ever read.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

WINDOW = 10
#: Lists that are intersected for each phrase, rarest first.
LISTS = 2


def index_words(text: Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, with A-Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def phrase_key(words: Column) -> Column:
    return F.xxhash64(words)


def phrases(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """Each distinct run of `length` words of the items: phrase (its key), words and the ids of the items that hold it.

    An item with fewer words is one phrase; items without words have none.
    """
    words = items.select("item_id", index_words(F.col("text")).alias("all")).filter(F.size("all") > 0)
    begins = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    runs = words.select("item_id", F.explode(F.transform(begins, lambda i: F.slice("all", i, length))).alias("words"))
    return runs.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items")).select(
        phrase_key(F.col("words")).alias("phrase"), "words", "items")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of the given terms: term, doc_id, position (from 0)."""
    words = docs.select("doc_id", F.posexplode(index_words(F.col("text"))).alias("position", "term"))
    return words.join(terms, "term")


def lookup_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each phrase its LISTS rarest terms in the documents, with their places; lists = how many it has."""
    terms = wanted.select("phrase", F.posexplode("words").alias("place", "term"))
    terms = terms.groupBy("phrase", "term").agg(F.min("place").alias("place"))
    counts = postings(docs, saved(terms.select("term").distinct())).groupBy("term").agg(F.count("*").alias("found"))
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("found", F.lit(0)), "term")
    ranked = terms.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarest)).filter(F.col("rank") <= LISTS)
    return ranked.withColumn("lists", F.count("*").over(Window.partitionBy("phrase")))


def shifted_postings(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Where each phrase would begin according to each of its lists: doc_id, phrase, begin, rank, lists."""
    index = saved(postings(docs, saved(lookup.select("term").distinct())))
    return index.join(lookup, "term").select("doc_id", "phrase", (F.col("position") - F.col("place")).alias("begin"), "rank", "lists")


def phrase_candidates(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Places (doc_id, phrase, begin) where all lists of a phrase agree."""
    found = shifted_postings(docs, saved(lookup_terms(docs, wanted))).filter("begin >= 0")
    return found.groupBy("doc_id", "phrase", "begin").agg(F.size(F.collect_set("rank")).alias("met"), F.first("lists").alias("lists")).filter(
        "met = lists").select("doc_id", "phrase", "begin")


def near_matches(docs: DataFrame, items: DataFrame, slack: int, length: int = WINDOW) -> DataFrame:
    """Phrases whose rarest terms occur in a document at most `slack` words out of their distance: doc_id, phrase, begin."""
    wanted = saved(phrases(items, length))
    found = saved(shifted_postings(docs, saved(lookup_terms(docs, wanted))))
    cell = F.floor(F.col("begin") / (slack + 1))
    a = found.filter("rank = 1").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    b = found.filter("rank = 2").select("doc_id", "phrase", F.col("begin").alias("other"), cell.alias("cell"))
    pairs = a.join(b, ["doc_id", "phrase", "cell"]).filter(F.abs(F.col("begin") - F.col("other")) <= slack)
    return pairs.unionByName(a.filter("lists = 1"), allowMissingColumns=True).select("doc_id", "phrase", "begin").distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in `carry`, n_words, n_hit and items for every row of `docs` (doc_id, text).

    n_hit counts the words inside any exact occurrence of a phrase of `length` item words, items lists the ids of the
    items that such phrases come from, sorted as text. Null and empty texts have no words and no hits. Rows that
    repeat a doc_id, also a null one, are each judged by their own text.
    """
    wanted = saved(phrases(items, length))
    places = phrase_candidates(docs, wanted).join(wanted, "phrase")
    place = F.struct((F.col("begin") + 1).alias("begin"), F.size("words").alias("length"), "phrase", "items")
    places = places.groupBy(F.col("doc_id").alias("place_doc")).agg(F.collect_list(place).alias("places"))
    texts = docs.select("doc_id", *dict.fromkeys(("text", *carry)))
    joined = texts.join(places, F.col("doc_id").eqNullSafe(F.col("place_doc")), "left").withColumn("words", index_words(F.col("text")))
    exact = F.filter("places", lambda p: phrase_key(F.slice("words", p.begin, p.length)) == p.phrase)
    hit = joined.select("doc_id", *carry, F.size("words").cast("long").alias("n_words"),
                        F.coalesce(exact, F.filter("places", lambda p: F.lit(False))).alias("exact"))
    covered = F.flatten(F.transform("exact", lambda p: F.sequence(p.begin, p.begin + p.length - 1)))
    ids = F.array_distinct(F.flatten(F.transform("exact", lambda p: p["items"].cast("array<string>"))))
    return hit.select("doc_id", *carry, "n_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
                      F.coalesce(F.array_sort(ids), F.array().cast("array<string>")).alias("items"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words that repeat benchmark items, and which items these are."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
