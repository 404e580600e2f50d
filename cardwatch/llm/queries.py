"""Jobs over a folder of tables, one function ``(spark, folder)`` per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import alignment, bpe, decontamination, fingerprints, html, lines, near_duplicates, quality, repeats, runs, secrets, token_counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract(_table(spark, folder, "pages"), html.train())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier document already holds."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with changed numbers or names."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited form, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs.select("doc_id", "text"), quality.learn(docs, _table(spark, folder, "labels")))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret-like string of every document with its score."""
    return secrets.find_secrets(_table(spark, folder, "documents"), secrets.train(secrets.example_findings()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one document of each group that is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the text without repetitions."""
    found = runs.periodic_runs(docs)
    # The longest run comes first, then the one that starts first, then the one with the smallest period.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("back"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(listed, "").alias("listed"), "collapsed")
    length = -F.col("best.back")
    return found.select(
        "doc_id", "n_runs", F.col("best.start").alias("start"), length.alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * length / F.col("best.period")).cast("long").alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents hold."""
    return lines.drop_shared_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, weighed by how often each pair of tokens meets anywhere."""
    found, _ = alignment.align(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found
