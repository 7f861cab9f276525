"""Turn a table of documents into token ids for training, in five stages.

``STAGES`` lists them in order as (name, function); each function takes
(spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next one's ``docs``.  All but the last keep the columns of
``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import exact_dedup, language, mixing, near_duplicates, pieces
from bizlens.workspace import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which no language is found; texts that mix languages are kept.

    If no document names its language, none can be found, and all documents are kept.
    """
    model = language.train(docs, "text", "lang", F.col("doc_id"))
    if not model.languages:
        return docs
    found = language.identify(model)(language.letters_only(F.col("text")))
    whole = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return whole.where(F.col("found.lang") != language.UNDETERMINED).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as its source's share of the mix asks."""
    return mixing.repeat_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every document."""
    return pieces.with_pieces(docs, pieces.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; the results between them go to the shared scratch folder."""
    space = Workspace.fresh(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(space.path(name))
        docs = spark.read.parquet(space.path(name))
    return docs
