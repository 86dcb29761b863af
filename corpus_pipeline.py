"""Corpus preprocessing pipeline: quality filtering, near-duplicate and substring removal, source mixing, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length, octet_length, size, when

from grantwatch.llm import bpe
from grantwatch.llm.frames import pack, unpack, sanitize_text
from grantwatch.llm.mixing import replicate_rows, plan_mix, weight_round_robin
from grantwatch.llm.near_dedup import drop_near_duplicates
from grantwatch.llm.quality_model import fit_quality, length_bucket, score_quality
from grantwatch.llm.queries import (
    DECISION_THRESHOLD,
    SOURCE_WEIGHTS,
    default_vocabulary,
    read_table,
)
from grantwatch.llm.suffix_dedup import remove_repeated_substrings
from grantwatch.workspace import materialize


def _pack_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Pack each row into a struct alongside ``input_cols``, so operator output cannot overwrite original columns."""
    return pack(docs, **{name: col(name) for name in input_cols})


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents that score below the threshold."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        [length_bucket()],
    )
    return unpack(
        score_quality(_pack_with_inputs(docs, "text"), model).filter(
            col("score") >= DECISION_THRESHOLD
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty as a result.

    Documents with no repeated substring pass through unchanged, even if their text is null or empty.
    """
    deduplicated = remove_repeated_substrings(_pack_with_inputs(docs, "doc_id", "text"))
    is_changed = size("spans") > 0
    columns = {"text": when(is_changed, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = when(is_changed, length("kept_text")).otherwise(
            col("row.n_chars")
        )
    is_fully_removed = exists(
        "spans", lambda span: span["end"] - span["start"] == octet_length("text")
    )
    return unpack(deduplicated.filter(~is_fully_removed), **columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Replicated documents keep their ``doc_id``."""
    return unpack(
        replicate_rows(
            plan_mix(
                _pack_with_inputs(docs, "doc_id", "text", "source"),
                weight_round_robin(SOURCE_WEIGHTS),
            )
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. ``round_trip`` is true if decoding restores the text."""
    encoded = bpe.encode(
        _pack_with_inputs(docs, "text"), default_vocabulary(), and_decode=True
    )
    round_trip = col("decoded") == sanitize_text().cast("binary")
    return unpack(
        encoded,
        token_ids=col("token_ids"),
        n_tokens=col("n_tokens"),
        round_trip=round_trip,
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
