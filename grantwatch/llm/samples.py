"""Bounded, deterministic text samples for training the classifiers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from grantwatch.llm.arrays import Ragged, to_struct_array
from grantwatch.llm.factorisation import SparseRows
from grantwatch.llm.frames import apply_chunked_udf


class SampleBounds(NamedTuple):
    """Upper limits on a sample: the number of distinct ``texts`` and their combined size, ``total_bytes``."""

    texts: int = 20_000
    total_bytes: int = 48 * 2**20


def binarize_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``target`` (1 for a true or positive label, otherwise 0), dropping rows with nulls."""
    return labels.select(
        "doc_id", (col(column).cast("double") > 0).cast("double").alias("target")
    ).dropna()


def sample_texts(
    docs: DataFrame, bounds: SampleBounds, labels: DataFrame | None = None
) -> DataFrame:
    """Sample the texts with the lowest hashes, returning one row of ``docs`` per text with its hash as ``lot``.

    Texts are deduplicated, so a heavily repeated text cannot dominate the sample. With ``labels`` from
    :func:`binarize_labels`, only labelled rows are sampled, and ``target`` is the mean label across a text's copies.
    """
    hashed_docs = docs.withColumn("lot", xxhash64("text"))
    candidates = hashed_docs.select(
        "doc_id", "lot", octet_length("text").alias("bytes")
    )
    candidates = (
        candidates.withColumn("target", lit(0.0))
        if labels is None
        else candidates.join(labels, "doc_id")
    )
    lowest_hashes = (
        candidates.filter(col("bytes") <= bounds.total_bytes)
        .groupBy("lot")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("bytes").alias("bytes"),
            avg("target").alias("target"),
        )
        .orderBy("lot")
        .limit(bounds.texts)
    )
    table = lowest_hashes.toArrow()
    within_budget = table[
        : int(
            np.searchsorted(
                np.cumsum(table["bytes"].to_numpy()), bounds.total_bytes, "right"
            )
        )
    ]
    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(within_budget, lowest_hashes.schema)
    )
    sampled = (
        hashed_docs.join(sample_keys, "lot")
        .filter("doc_id <=> first_id")
        .drop("doc_id", "first_id", "bytes")
    )
    min_row = F.min(struct(*(name for name in sampled.columns if name != "lot")))
    return sampled.groupBy("lot").agg(min_row.alias("rest")).select("lot", "rest.*")


def collect_examples(
    sample: DataFrame,
    extract_features: Callable[..., SparseRows],
    columns: list[str],
    num_features: int,
) -> tuple[SparseRows, np.ndarray]:
    """Apply ``extract_features`` to ``columns`` on the executors, then collect the features and ``target``."""

    def encode_features(*arrays: pa.Array) -> pa.Array:
        rows = extract_features(*arrays)
        values = Ragged(rows.values, rows.features.offsets)
        return to_struct_array(
            features=rows.features.to_bytes(), values=values.to_bytes()
        )

    encoded = apply_chunked_udf(
        encode_features, "features binary, values binary", *columns
    ).alias("described")
    table = (
        sample.select("lot", "target", encoded)
        .select("lot", "target", "described.*")
        .toArrow()
        .sort_by("lot")
    )
    features = Ragged.from_bytes(table["features"].combine_chunks(), np.int32)
    values = Ragged.from_bytes(table["values"].combine_chunks(), np.float32).values
    return SparseRows(features, values, num_features), table["target"].to_numpy()
