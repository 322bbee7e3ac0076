"""The operators over whole tables of a folder, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    captures,
    decontamination,
    language_model,
    line_alignment,
    line_quality,
    mixing,
    packing,
    quality_model,
    repeated_text,
    secrets,
    simhash,
)
from tripflow.llm.storage import new_folder, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """Fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources weighing 5, 2 and 1 takes."""
    taken = mixing.mix(_table(spark, folder, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model.train(docs, labels, learn_from=_fold(3) != 1)
    return quality_model.score(docs, model).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 3 == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = simhash.fingerprints(_table(spark, folder, "documents"), shingle_words=4)
    return simhash.near_duplicates(prints, distance=4).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    judged = line_quality.clean_lines(_table(spark, folder, "documents"))
    return judged.drop("cleaned").withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then find each capture by its URL and read it back."""
    pages = _table(spark, folder, "pages")
    archive, index = new_folder(spark, "archive"), new_folder(spark, "capture-index")
    captures.write_archives(pages, archive)
    records = stored(captures.read_archives(spark, archive), "records")
    captures.write_index(records, index)
    found = captures.find(pages, index).select("file", "offset")
    return records.join(found, ["file", "offset"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the edits of the best match."""
    found = decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "start_word", "distance")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack(_table(spark, folder, "documents"))


def earlier_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    left = repeated_text.remove_repeats(_table(spark, folder, "documents"), length=50)
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    scores = language_model.score(_table(spark, folder, "documents"), learn_from=_fold(7) != 2)
    held_out = F.crc32(F.col("id").cast("string")) % 7 == 2
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), *scores.columns[1:])


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line blocks that an earlier one holds."""
    cleaned = line_alignment.remove_shared_lines(_table(spark, folder, "documents"))
    return cleaned.withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each marked kind, and where all of them are."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
