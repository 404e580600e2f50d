"""Removal of lines that many documents share, with DataFrame functions only.

Every line becomes a key: outer white space goes and ASCII letters are lowered. Keys are
compared by two 64-bit hashes. One aggregation counts the documents of each key, the
keys of too many documents are joined back to the places where they stand, and each
document is put together again from the lines that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import written

MOST_DOCUMENTS = 2
SHORTEST = 20
_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["one", "two"]


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space and with A to Z in lower case; other letters stay as they are."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, most: int = MOST_DOCUMENTS, shortest: int = SHORTEST) -> DataFrame:
    """Drop the lines whose key stands in more than ``most`` documents, except in the document with the largest id.

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_lines (before dropping), n_dropped and kept, the other lines joined by a
    line break. Keys shorter than ``shortest`` characters always stay. A null or empty text is one
    empty line. Rows that repeat an id count as one document. Rows without an id are returned
    whole and count for no line. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows that repeat an id may differ in text, so a place is named by both.
    rows = rows.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    places = rows.where("doc_id is not null").select("doc_id", "version", F.posexplode("lines").alias("place", "line"))
    places = places.select("doc_id", "version", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= shortest)
    places = places.select("doc_id", "version", "place", F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two"))

    # Written first, so that Spark sees its size and can split the places of a very frequent line.
    counted = places.groupBy(*_KEY).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
    shared = written(counted.where(F.col("documents") > most).select(*_KEY, "last"), "shared_lines")
    dropped = places.join(shared, _KEY).where("doc_id < last").groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped"))

    marked = rows.join(dropped, ["doc_id", "version"], "left")
    all_places = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.transform(F.array_except(all_places, "dropped"), lambda place: F.get("lines", place))
    return marked.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(stay), "\n").alias("kept"))
