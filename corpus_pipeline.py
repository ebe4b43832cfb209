"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run`` writes
that to the shared work folder, and the next stage reads it from there.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.contamination import benchmark_matches
from gridspark.llm.near_duplicates import near_duplicate_groups
from gridspark.llm.packing import pack_documents
from gridspark.llm.personal_data import find_personal_data, redact
from gridspark.llm.queries import table, tokenizer_file
from gridspark.llm.storage import staged
from gridspark.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below one half."""
    model = train_toxicity(docs, table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id.

    Ids may repeat or be missing, so each row gets a key of its own.  Texts
    without words are in no group and stay.
    """
    keyed = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = (keyed.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(first).select("first._row"))
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least one word in twenty stems from a benchmark item.

    Only the text decides, so rows are told apart by its hash; ids may repeat or
    be missing.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = benchmark_matches(texts, table(spark, folder, "benchmark"))
    bad = found.where("n_hit > 0 and 20 * n_hit >= n_words").select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", F.xxhash64("text")).join(bad, "_text", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = redact(find_personal_data(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark contamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
