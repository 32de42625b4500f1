"""Named corpus queries: each applies one operator to the whole of its tables in a folder.

Results are compact digests (counts, hashes, verdicts) that can be compared between runs;
the operators' own functions return texts, spans and files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, chat, classifier, decontaminate, density, outliers, phrases, pii, secrets, url_rules, vector_codes, warc
from tallyspark.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the token ids and of the text decoded from them, per document."""
    ranks = bpe.read_ranks(ranks_path())
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), ranks, ["doc_id"])
    return encoded.select("kept.doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode_tokens(F.col("token_ids"), ranks, spark), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a new archive and read back: payload size and digest, response or revisit."""
    archive = scratch_folder(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a passage shared with a benchmark item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, folder, "benchmark"))
    hits = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("found.item_ids"), ","), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"))


def text_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics of each document and whether it is kept."""
    judged = outliers.judge_texts(_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "verdict.base_failed", "verdict.kept", "verdict.distance")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", density.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts per base kind, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text"), secrets.learn_formats(docs)).alias("spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return pii.replace_entities(_table(spark, folder, "documents").select("doc_id", "text"), key="corpus")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document from a classifier that never saw the held-out quarter's labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    score = classifier.score_texts(F.col("text"), classifier.fit(docs, labels), spark)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


# Sites and folders with their verdicts: (host, beginning of the path, verdict).
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of each embedding, the error of all with its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from formatted conversations.

    ``messages`` has rows (conv_id, turn, role, text).
    """
    formatted = chat.format_conversations(messages.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    back = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
