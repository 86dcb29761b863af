"""Near-duplicate detection using DartMinHash signatures and LSH banding.

Each document is represented as a multiset of word shingles. Two documents are linked if their weighted Jaccard
similarity meets a threshold, and the duplicate classes are the connected components of those links. Two passes avoid
an all-pairs comparison within each bucket:

1. Compare each member exactly with the bucket's centre, the member with the most collisions across all bands. Among
   variants of a document, the centre is the closest to the original, so this pass connects nearly everything.
2. If a bucket's other members still span several classes, check for missed links using prefix filtering. Two similar
   documents must share one of their rarest shingles (Xiao et al., 2008), so only those pairs are compared.

The resulting classes are the same as those from comparing all pairs in every bucket.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    struct,
    transform,
    xxhash64,
)

from grantwatch.llm.arrays import Ragged, count_hashes_per_row, pack_row_hash_keys
from grantwatch.llm.corpus import Corpus
from grantwatch.llm.darts import compute_band_keys, compute_signatures
from grantwatch.llm.frames import apply_chunked_udf, unpack, sanitize_text
from grantwatch.llm.sieve import Records, find_duplicate_key_records
from grantwatch.llm.texts import hash_shingles, words
from grantwatch.operators.graph import connected_components
from grantwatch.operators.joins import salted_join
from grantwatch.workspace import materialize, materialize_measured

# Floating-point tolerance, so that a bound never prunes a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


class NearDedupConfig(NamedTuple):
    """Shingling and LSH settings. By default, a pair at the threshold shares a band with probability 0.99995."""

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 25
    band_size: int = 5


def count_shingles(texts: pa.Array, shingle_words: int) -> tuple[Ragged, np.ndarray]:
    """Return each lowercased text's distinct shingle hashes and counts. A text with too few words is one shingle."""
    shingles = hash_shingles(
        words(pc.utf8_lower(texts)).hashes(), shingle_words, keep_short=True
    )
    return count_hashes_per_row(shingles.owners, shingles.values, len(shingles))


def compute_weighted_jaccard(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> np.ndarray:
    """Return the weighted Jaccard similarity of each text pair: ``sum(min) / sum(max)`` over shingle counts."""
    (left_shingles, left_counts), (right_shingles, right_counts) = (
        count_shingles(texts, shingle_words) for texts in (left, right)
    )
    left_keys = pack_row_hash_keys(left_shingles)
    right_keys = pack_row_hash_keys(right_shingles)
    indices = np.searchsorted(right_keys, left_keys)
    matched_counts = np.where(
        np.append(right_keys, np.uint64(0))[indices] == left_keys,
        np.append(right_counts, 0)[indices],
        0,
    )
    overlap = left_shingles.sums(np.minimum(left_counts, matched_counts))
    return overlap / np.maximum(
        left_shingles.sums(left_counts) + right_shingles.sums(right_counts) - overlap, 1
    )


def _with_full_text(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", sanitize_text())


def _buckets(corpus: Corpus, config: NearDedupConfig) -> DataFrame:
    """Return the ``key``, ``doc``, ``weight`` and bucket ``centre`` for each non-centre member of an LSH bucket."""

    def build_band_records(batch: pa.RecordBatch) -> Records:
        shingles, counts = count_shingles(batch["text"], config.shingle_words)
        weights = shingles.sums(counts)
        keys = compute_band_keys(
            compute_signatures(shingles, counts, config.bands * config.band_size)[
                weights > 0
            ],
            config.bands,
        )
        row_ids = np.repeat(np.flatnonzero(weights), config.bands)
        return {
            "key": keys.ravel().view(np.int64),
            "doc": batch["doc"].to_numpy()[row_ids],
            "weight": weights[row_ids],
        }

    texts = _with_full_text(corpus.distinct_texts())
    members = materialize(
        find_duplicate_key_records(
            texts,
            build_band_records,
            {"weight": "int"},
            expected=config.bands * corpus.rows,
        )
    )
    with_bucket_size = salted_join(
        members, members.groupBy("key").count(), ["key"], spread_by=["doc"]
    )
    members = materialize(
        with_bucket_size.withColumn(
            "mates", F.sum(col("count") - 1).over(Window.partitionBy("doc"))
        )
    )
    centres = members.groupBy("key").agg(
        expr("min(struct(-mates AS rank, weight, doc)) AS centre")
    )
    with_centre = salted_join(members, centres, ["key"], spread_by=["doc"]).filter(
        "doc <> centre.doc"
    )
    return materialize(with_centre.select("key", "doc", "weight", "centre"))


def _verify_pairs(
    texts: DataFrame, pairs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the (``source``, ``target``) pairs whose exact similarity meets the threshold."""

    def compare_texts(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(compute_weighted_jaccard(left, right, config.shingle_words))

    pairs, metrics = materialize_measured(
        pairs.select("source", "target").distinct(), n=count("*")
    )
    if not metrics["n"]:
        return pairs
    with_left_text = salted_join(
        pairs, texts.toDF("source", "left"), ["source"], spread_by=["target"]
    )
    with_both_texts = salted_join(
        with_left_text,
        texts.toDF("target", "right"),
        ["target"],
        spread_by=["source"],
        sized_by=pairs,
    )
    similarity = apply_chunked_udf(compare_texts, "double", "left", "right").alias(
        "similarity"
    )
    scored_pairs = materialize(with_both_texts.select("source", "target", similarity))
    return scored_pairs.filter(col("similarity") >= config.similarity).drop(
        "similarity"
    )


def _select_prefix_shingles(
    texts: DataFrame, total_weight: int, config: NearDedupConfig
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a ``doc`` shares with a near-duplicate.

    ``reach`` is an upper bound on that near-duplicate's weight, derived from the document's cumulative count of this
    shingle and more frequent ones.
    """

    def build_shingle_records(batch: pa.RecordBatch) -> Records:
        shingles, counts = count_shingles(batch["text"], config.shingle_words)
        doc_columns = {
            "doc": batch["doc"].to_numpy()[shingles.owners],
            "weight": shingles.sums(counts)[shingles.owners],
        }
        return {"key": shingles.values.view(np.int64), "times": counts} | doc_columns

    fields = {"times": "int", "weight": "int"}
    shared_shingles = materialize(
        find_duplicate_key_records(texts, build_shingle_records, fields, total_weight)
    )
    with_doc_frequency = salted_join(
        shared_shingles,
        shared_shingles.groupBy("key").count(),
        ["key"],
        spread_by=["doc"],
    )
    frequency_window = Window.partitionBy("doc").orderBy(desc("count"), "key")
    max_overlap = F.sum("times").over(frequency_window)
    return (
        with_doc_frequency.withColumn(
            "reach",
            max_overlap * (_TOLERANCE_FACTOR * (1 + 1 / config.similarity))
            - col("weight"),
        )
        .filter(col("reach") >= config.similarity * col("weight"))
        .selectExpr("doc", "key AS shingle", "reach")
    )


def _could_link(smaller_col: str, larger_col: str) -> Column:
    """Check that two structs belong to different classes and satisfy each other's weight bound.

    Each struct describes either one document or a group, by its minimum ``weight`` and maximum ``reach``.
    """
    return expr(
        f"{smaller_col}.class <> {larger_col}.class"
        f" AND {smaller_col}.weight <= {larger_col}.reach AND {larger_col}.weight <= {smaller_col}.reach"
    )


def _find_cross_class_pairs(entries: DataFrame) -> DataFrame:
    """Return cross-class candidate pairs that share a ``cell``, pruning by class before joining to its members."""
    member = struct("doc", "class", "weight", "reach")
    groups = materialize(
        entries.groupBy("cell", "class").agg(
            expr("min(weight) weight"), expr("max(reach) reach")
        )
    )
    group = struct("class", "weight", "reach")
    can_be_smaller = expr("weight <= reach")
    smaller_groups = groups.filter(can_be_smaller).select("cell", group.alias("light"))
    candidates = salted_join(
        entries.select("cell", member.alias("heavy")),
        smaller_groups,
        ["cell"],
        spread_by=["heavy"],
    )
    candidates = materialize(
        candidates.filter(_could_link("light", "heavy")).select(
            "cell", "light.class", "heavy"
        )
    )
    smaller_docs = entries.filter(can_be_smaller).select(
        "cell", "class", member.alias("light")
    )
    return (
        salted_join(candidates, smaller_docs, ["cell", "class"], spread_by=["heavy"])
        .filter(
            _could_link("light", "heavy")
            & expr("(light.weight, light.doc) < (heavy.weight, heavy.doc)")
        )
        .selectExpr("heavy.doc AS source", "light.doc AS target")
    )


def _find_missing_links(
    texts: DataFrame, buckets: DataFrame, classes: DataFrame, config: NearDedupConfig
) -> DataFrame | None:
    """Return links between bucket members not yet connected by ``classes``, or None if no such link is possible."""
    with_class = buckets.join(classes.toDF("doc", "class"), "doc", "left")
    members = materialize(
        with_class.selectExpr("key", "doc", "weight", "coalesce(class, doc) AS class")
    )
    spans_classes = expr("min(class) < max(class)").alias("mixed")
    candidate_members = salted_join(
        members,
        members.groupBy("key").agg(spans_classes).filter("mixed"),
        ["key"],
        "left_semi",
        ["doc"],
    )
    keys_by_doc = candidate_members.groupBy("doc", "class", "weight").agg(
        collect_set("key").alias("keys")
    )
    docs, metrics = materialize_measured(keys_by_doc, weight=F.sum("weight"))
    if not metrics["weight"]:
        return None
    prefixes = _select_prefix_shingles(
        texts.join(docs, "doc", "left_semi"), metrics["weight"], config
    )
    prefixes = materialize(prefixes.join(docs.drop("keys"), "doc"))
    candidate_shingles = (
        prefixes.groupBy("shingle")
        .agg(spans_classes, expr("any(weight <= reach) AS open"))
        .filter("mixed AND open")
    )
    candidate_prefixes = salted_join(
        prefixes, candidate_shingles, ["shingle"], "left_semi", ["doc"]
    ).join(docs.select("doc", "keys"), "doc")
    with_blocking_key = candidate_prefixes.withColumn(
        "cell", explode(transform("keys", lambda key: xxhash64(key, "shingle")))
    )
    entries, metrics = materialize_measured(
        with_blocking_key.drop("keys", "shingle"), n=count("*")
    )
    return (
        _verify_pairs(texts, _find_cross_class_pairs(entries), config)
        if metrics["n"]
        else None
    )


def _compute_duplicate_classes(corpus: Corpus, config: NearDedupConfig) -> DataFrame:
    """Return the ``class_id`` of each ``doc`` that has an exact duplicate or a near-duplicate."""
    buckets = _buckets(corpus, config)
    texts = materialize(
        _with_full_text(
            corpus.texts_of(
                buckets.selectExpr("explode(array(doc, centre.doc)) AS doc")
            )
        )
    )
    weight_cols = "weight", "centre.weight"
    candidates = buckets.filter(
        least(*weight_cols) * _TOLERANCE_FACTOR
        >= config.similarity * greatest(*weight_cols)
    )
    centre_pairs = candidates.selectExpr("doc AS source", "centre.doc AS target")
    classes = connected_components(_verify_pairs(texts, centre_pairs, config))
    missing_links = _find_missing_links(texts, buckets, classes, config)
    if missing_links is not None and not missing_links.isEmpty():
        classes = connected_components(
            classes.toDF("source", "target").unionByName(missing_links)
        )
    copies = salted_join(
        corpus.copies, classes.toDF("first", "class_id"), ["first"], "left", ["doc"]
    )
    exact_duplicates = copies.filter("doc <> first").selectExpr(
        "doc", "coalesce(class_id, first) AS class_id"
    )
    return classes.toDF("doc", "class_id").unionByName(exact_duplicates)


def assign_near_duplicate_classes(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in each document's connected component.

    Identical texts and duplicate rows always share a class, as do all null and empty texts. A text without words has
    no near-duplicate links. See :class:`Corpus` for how null and duplicate ids are handled.
    """
    corpus = Corpus(docs)
    return unpack(
        corpus.attach(_compute_duplicate_classes(corpus, config)),
        class_id=coalesce("class_id", "doc"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate to one row per class, keeping the lowest ``doc_id`` and dropping any duplicates of that row."""
    corpus = Corpus(docs)
    representatives = (
        corpus.attach(_compute_duplicate_classes(corpus, config))
        .filter("class_id IS NULL OR class_id = doc")
        .select("row", "doc")
    )
    return unpack(corpus.once_per_doc(representatives))
