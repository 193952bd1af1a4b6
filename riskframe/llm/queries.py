"""The operators applied to whole tables with production settings.

Each query is a function of the session and a folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.fingerprints import fingerprint_versions
from riskframe.llm.host_rules import apply_host_rules
from riskframe.llm.language_model import score_documents
from riskframe.llm.line_runs import delete_copied_runs
from riskframe.llm.main_text import extract_main_text
from riskframe.llm.mixing import mix_sources
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.subwords import decode_documents, encode_documents
from riskframe.llm.url_filter import filter_urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judge_page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    return filter_urls(table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "term_weight")


def fingerprint_document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    return fingerprint_versions(table(spark, folder, "documents"))


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document by chunk, with length and hash of the text decoded from them."""
    encoded = encode_documents(table(spark, folder, "documents"), piece_model())
    return decode_documents(encoded, piece_model()).select(
        "doc_id", "chunk", "n_tokens", "ids", F.char_length("text").alias("decoded_chars"), F.xxhash64("text").alias("decoded_hash"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word measures and the host-level verdict of every document."""
    return apply_host_rules(table(spark, folder, "documents"), host="source")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed by source, small sources lifted, in random order."""
    return mix_sources(table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"), words=4, max_bits=4)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def delete_copied_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without line runs that occurred before, and how many lines went."""
    return delete_copied_runs(table(spark, folder, "documents"))


def score_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a backoff model of six sevenths of them."""
    return score_documents(table(spark, folder, "documents"))
