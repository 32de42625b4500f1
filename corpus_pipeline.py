"""Turn raw documents into training tokens, one stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every
stage's result as Parquet in the shared checkpoint folder and hands it to the next, so a
stopped run loses one stage at most. All stages but the last keep the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, decontaminate, near_dups, outliers, pii
from tallyspark.llm.queries import ranks_path
from tallyspark.session import scratch_folder, stable_checkpoint


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and its column's name.

    Rows keep their numbers when ``docs`` is read again, as long as they come in the same order; those of files do.
    """
    row = _unused(docs, "row")
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def _without(numbered: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``numbered`` without the rows in ``dropped``; texts stay where they are while the dropped numbers are few enough to send out."""
    dropped = stable_checkpoint(dropped.select(row))
    small = dropped.count() <= near_dups.BROADCAST_IDS
    return numbered.join(F.broadcast(dropped) if small else dropped, row, "left_anti").drop(row)


def keep_usual_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the base rules or are outliers for their language and source."""
    numbered, row = _numbered(docs)
    return _without(numbered, outliers.judge_texts(numbered, [row]).where("not verdict.kept"), row)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so different texts stay under a null or
    repeated doc_id. Rows without words are in no group, and all stay.
    """
    numbered, row = _numbered(docs)
    groups = near_dups.near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    members = stable_checkpoint(groups.select(row, "component_id").join(numbered.select(row, "doc_id"), row))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = members.groupBy("component_id").agg(F.min(order)[row].alias(row))
    return _without(numbered, members.join(first, row, "left_anti"), row)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = _unused(docs, "found")
    judged = decontaminate.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), found)
    return judged.where(F.size(F.col(found)["spans"]) == 0).drop(found)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data; n_chars follows the new text."""
    replaced = pii.replace_entities(docs, key="corpus")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers."""
    keep = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return bpe.encode_texts(docs, bpe.read_ranks(ranks_path()), keep).select("kept.*", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_usual_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
