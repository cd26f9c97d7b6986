"""From raw documents to an encoded training corpus.

Each stage takes the documents that the one before kept. Toxic documents go, then exact
copies and near copies; what is left is mixed to target weights by source and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairlink.llm import jobs
from pairlink.llm.exact_copies import drop_copies
from pairlink.llm.mixing import mix_sources
from pairlink.llm.piece_coding import encode_pieces
from pairlink.llm.shingle_join import keep_first_of_similar
from pairlink.llm.toxicity import learn_toxicity, score_toxicity
from pairlink.sources.storage import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the stored labels finds toxic."""
    model = learn_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return keep_first_of_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target size."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into piece ids."""
    return encode_pieces(docs, jobs.vocabulary("piece_bpe_32k.model", None)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
