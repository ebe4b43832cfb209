"""Corpus jobs over the tables of a data folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.contamination import benchmark_matches
from gridspark.llm.dataset_manifest import check_rows, digest_of
from gridspark.llm.fingerprints import similar_fingerprints
from gridspark.llm.licenses import find_licences
from gridspark.llm.near_duplicates import near_duplicate_groups
from gridspark.llm.packing import pack_documents
from gridspark.llm.personal_data import KINDS as PERSONAL_KINDS
from gridspark.llm.personal_data import find_personal_data
from gridspark.llm.token_store import read_token_shards, write_token_shards
from gridspark.llm.top_k import scaled, top_k_inner_product
from gridspark.llm.toxicity import score_toxicity, train_toxicity
from gridspark.llm.web_archive import merge_captures, write_archives
from gridspark.llm.whitening import whiten, whole_numbers


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def vector_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners, by inner product, of every 20th embedding."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, 20)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and store all documents, read them back, and describe their ids."""
    shards = write_token_shards(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _spans_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each kind, a digest of the spans of these kinds, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(*kinds))).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col(spans)).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stem from benchmark items; contaminated from one in twenty."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return _spans_report(found, "personal", PERSONAL_KINDS)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return their captures in order of URL and time."""
    return merge_captures(write_archives(table(spark, folder, "pages")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(documents, table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def licence_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences documents name."""
    return find_licences(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; one row for each piece."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_group")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def manifest_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against a manifest of all, after one in seven had its length changed."""
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    before, now = (digest_of(*map(F.col, ("doc_id", "source", "lang")), length, F.col("text"))
                   for length in (F.col("n_chars"), F.col("n_chars") + changed.cast("int")))
    rows = table(spark, folder, "documents").select("doc_id", "lang", before.alias("leaf"), now.alias("present"))
    return check_rows(rows, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return similar_fingerprints(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight main directions, each scaled to variance one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))
