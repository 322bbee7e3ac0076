"""Turn a table of documents into packed rows of token ids.

Each stage takes what the one before it kept, written as Parquet in shared
storage.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, mixing, packing, quality_model, simhash
from tripflow.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the quality labels, doesn't reject."""
    model = quality_model.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.keep_good(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group.

    Of rows with one id a single one stays; rows without id all do.
    """
    prints = simhash.fingerprints(docs, shingle_words=4)
    groups = stored(simhash.near_duplicates(prints, distance=4), "groups")
    counts = groups.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("rows"), F.min("component").alias("component"))
    marked = stored(counts.where("component <> id OR rows > 1"), "marked")
    others = docs.join(marked, docs["doc_id"] == marked["id"], "left_anti")
    repeated = marked.where("component = id")
    repeated = docs.join(repeated, docs["doc_id"] == repeated["id"], "left_semi").dropDuplicates(["doc_id"])
    return others.unionByName(repeated)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = stored(found.select("id").distinct(), "leaks")
    return docs.join(leaks, docs["doc_id"] == leaks["id"], "left_anti")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, to the nearest whole number."""
    return mixing.mixed(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as packed rows of token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mixing", mixed_documents),
    ("token packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
