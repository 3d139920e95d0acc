"""Registered queries over the tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations``.

Each takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (code_search, language, mixing, packing, personal_data, quality, secret_scan, simhash, toxicity,
                         url_filter)
from loglens.sources.tables import read_table


#: Host, path and verdict of the rules for the sites of ``pages``.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each document's identifiers by kind, their digest, and all spans that sanitising would change."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(personal_data.listed(F.col("identifiers")), 256)
    return found.select("doc_id", *map(count, personal_data.KINDS), digest.alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, by a model that a quarter of the documents is held out from."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(remainder == 2, F.lit(False)))
    model = language.learn_languages(docs.filter(~F.col("held_out")))
    return language.label_languages(docs, model, ["doc_id", "held_out"]).drop("spans")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used: by the site rules, else unless its host is listed for its name."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    rules = spark.createDataFrame([(*rule, True) for rule in SITE_RULES],
                                  "host string, path string, verdict string, is_rule boolean")
    judged = url_filter.judge_urls(pages, rules.unionByName(url_filter.banned_hosts(pages)))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest codes for every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    codes = vectors.select(F.col("vec_id").cast("long").alias("id"), code_search.sign_code("embedding").alias("code"))
    return code_search.nearest_codes(codes, codes.filter("id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Each document's candidates and secrets, with the secrets' places."""
    return secret_scan.find_secrets(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each piece of each document with its place in a training sequence of 2,048 tokens."""
    cut = packing.pieces(read_table(spark, root, "documents"), tokenizer_file(), with_ids=False)
    return packing.pack(cut)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of each document, beside its source's target."""
    return mixing.mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that a fifth of the documents is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out)
    weights = toxicity.learn_toxicity(docs.filter(~F.col("held_out")), read_table(spark, root, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_scorer(weights)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    judged = quality.verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "measures.*", "kept").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality.CUTOFFS)
