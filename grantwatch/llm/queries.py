"""Queries that apply each operator to a whole corpus and return one row per document.

A corpus is a folder with the Parquet tables ``documents`` and, for the classifiers, ``labels``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from grantwatch.llm import bpe
from grantwatch.llm.frames import use_small_batches
from grantwatch.llm.languages import fit_profiles, identify_languages
from grantwatch.llm.mixing import plan_mix, weight_round_robin
from grantwatch.llm.near_dedup import assign_near_duplicate_classes
from grantwatch.llm.passage_dedup import remove_repeated_passages
from grantwatch.llm.quality_model import fit_quality, length_bucket, score_quality
from grantwatch.llm.quality_rules import apply_rules
from grantwatch.llm.suffix_dedup import remove_repeated_substrings
from grantwatch.llm.toxicity import fit_toxicity, score_toxicity

DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, configuring the session to use small batches for long texts."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out, "score", predicted.alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"),
        default_vocabulary(),
        packed=True,
        and_decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return passages of 50 or more words that nearly duplicate an earlier document, and each text without them."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "shares_passage",
        "n_words",
        "n_removed_words",
        "passages",
        "kept_text AS text",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text for quality, holding out the labels of 20% of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    model = fit_quality(
        docs, read_table(spark, folder, "labels").filter(~held_out), [length_bucket()]
    )
    return _select_predictions(score_quality(docs, model), held_out)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each text is covered by duplicate 200-byte substrings, and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag all but the cluster's representative as duplicates."""
    clusters = assign_near_duplicate_classes(read_table(spark, folder, "documents"))
    return clusters.selectExpr(
        "doc_id", "class_id", "class_id <> doc_id AS is_duplicate"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text for toxicity, holding out the labels of 25% of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every text, holding out 25% of the documents when fitting the language profiles."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, with round-robin source weights of 5, 2 and 1 and at most three epochs."""
    plan = plan_mix(
        read_table(spark, folder, "documents"), weight_round_robin(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's basic counts and whether it passes the rule-based quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = apply_rules(read_table(spark, folder, "documents"))
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )
