"""From raw documents to token ids: five stages, each written to the shared folder and read again.

Low-quality documents go first, then all but one of each group of near duplicates,
then documents that hold benchmark items. Secrets in what is left are masked,
and the last stage turns the texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, decontamination, near_duplicates, quality, secrets
from cardwatch.llm.queries import tokenizer_file
from cardwatch.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled documents of the folder."""
    model = quality.learn(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    name = "_quality" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    return quality.score(docs, model, name).where(F.col(name) >= quality.ACCEPTED).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; documents without an id stay.

    Of rows that repeat an id the one with the smallest text stays, which also speaks for the id in the groups.
    """
    gone = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    again = left.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    one = again.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(one)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts and the sizes brought up to date."""
    masked = secrets.mask_secrets(docs, secrets.train(secrets.example_findings()))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
