"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns every token piece with its ids and its place,
from which `packing.build_sequences` joins the training sequences. Stages are
written to shared storage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.llm import decontamination, language, packing, personal_data, similar_documents
from quartermart.llm.membership import may_contain
from quartermart.operators.components import materialise

#: Python workers live through all stages, so packing must not fill their memory with words.
REMEMBERED_WORDS = 100_000
#: Bytes that tasks hand to Python at a time, or one row. Several copies of a batch exist at once, and in other forms
#: than text it is larger, so neither many texts nor long ones may fill a worker's memory.
BYTES_PER_BATCH = 2 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _on_whole_texts(stage: Stage) -> Stage:
    """Let the session hand texts to Python in small batches from this stage on."""
    @wraps(stage)
    def in_small_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
        return stage(spark, docs, data_dir)

    return in_small_batches


@_on_whole_texts
def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters. Texts in several languages stay, and so does
    everything when no document says its language, since nothing can be learned then."""
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    found = language.identify_languages(docs, profiles)
    return found.filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


@_on_whole_texts
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    A document is its id and its text: different texts under one id are judged apart,
    and of rows that repeat both one stays. Documents without an id come first."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = similar_documents.group_similar(docs.select(key.alias("_key"), "text"), id_column="_key")
    seen = groups.groupBy("_key").agg(F.count(F.lit(1)).alias("rows"), F.first("component_id").alias("first"))
    judged = materialise(seen.filter((F.col("rows") > 1) | (F.col("_key") != F.col("first"))), "similar-documents")
    keyed = docs.withColumn("_key", key)
    concerned = may_contain(judged, "_key")(F.col("_key"))
    dropped = judged.filter(F.col("_key") != F.col("first")).select("_key")
    left = keyed.filter(concerned).join(dropped, "_key", "left_anti").dropDuplicates(["_key"])
    return keyed.filter(~concerned).select(*docs.columns).unionByName(left.select(*docs.columns))


@_on_whole_texts
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table `benchmark`."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_leaks(docs, benchmark)
    return found.filter(F.size("leaks") == 0).select(*docs.columns)


@_on_whole_texts
def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and update their length."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_on_whole_texts
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens and return its pieces with their
    token ids. The tokenizer is read from the folder named by the environment variable
    TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.tokenize(docs, tokenizer, remembered_words=REMEMBERED_WORDS)
    return packing.pack(materialise(pieces, "token-pieces"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data masking", mask_identifiers),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, data_dir)
