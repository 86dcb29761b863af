"""Substring joins that avoid comparing every text in a group with every search string (needle)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    contains,
    explode,
    expr,
    format_string,
    least,
    length,
    lit,
    regexp_extract_all,
    xxhash64,
)

from grantwatch.operators.joins import Dimension, join_dimension

MAX_DIRECT_SEARCH_NEEDLES = 256
_ANCHOR_LENGTH = 6


def _explode_ngrams(text_col: str) -> Column:
    """Explode a string column into one row per distinct n-gram of ``_width`` characters."""
    ngram_pattern = format_string("(?s)(?=(.{%d}))", "_width")
    return explode(array_distinct(regexp_extract_all(text_col, ngram_pattern)))


def _select_anchors(needles: DataFrame, keys: list[str], needle_col: str) -> Dimension:
    """Index each needle by its anchor: the n-gram (``_piece``) that it shares with the fewest other needles."""
    ngrams = needles.withColumn(
        "_width", least(length(needle_col), lit(_ANCHOR_LENGTH))
    )
    ngrams = ngrams.withColumn("_piece", _explode_ngrams(needle_col))
    ngram_counts = ngrams.groupBy(*keys, "_piece").agg(expr("count(*) AS _needles"))
    rarest_ngrams = (
        join_dimension(ngrams, ngram_counts, [*keys, "_piece"])
        .groupBy(*keys, needle_col)
        .agg(expr("min(struct(_needles, _piece))._piece AS _piece"))
    )
    return Dimension(rarest_ngrams, [*keys, "_piece"])


def _find_indexed_candidates(
    texts: DataFrame,
    needles: DataFrame,
    keys: list[str],
    text_col: str,
    needle_col: str,
) -> DataFrame:
    """Pair each needle with the texts that contain its anchor.

    Each distinct text is tokenized once, and its n-grams carry only its hash. A hash collision only adds a candidate.
    """
    anchors = _select_anchors(needles, keys, needle_col)
    widths = anchors.rows.selectExpr(*keys, "length(_piece) AS _width").distinct()
    hashed = texts.withColumn("_hash", xxhash64(text_col))
    distinct_texts = join_dimension(
        hashed.select(*keys, text_col, "_hash"), widths, keys
    ).distinct()
    matches = anchors.join_to(
        distinct_texts.select(*keys, "_hash", _explode_ngrams(text_col).alias("_piece"))
    )
    return join_dimension(
        hashed, matches.select(*keys, "_hash", needle_col).distinct(), [*keys, "_hash"]
    ).drop("_hash")


def join_containing(
    texts: DataFrame,
    needles: DataFrame,
    keys: Sequence[str],
    text_col: str,
    needle_col: str,
    direct_limit: int = MAX_DIRECT_SEARCH_NEEDLES,
) -> DataFrame:
    """Join ``texts`` to the distinct ``needles`` on ``keys`` where ``text_col`` contains ``needle_col``.

    Groups with at most ``direct_limit`` needles are searched directly. Larger groups use an n-gram index.
    Both strategies are exact.
    """
    keys = list(keys)
    needles = needles.select(*keys, needle_col).distinct()
    large_groups = Dimension(
        needles.groupBy(*keys).count().filter(f"count > {direct_limit}").drop("count"),
        keys,
    )
    candidates = join_dimension(texts, large_groups.join_to(needles, "left_anti"), keys)
    if large_groups.size_bytes:
        indexed = _find_indexed_candidates(
            texts,
            large_groups.join_to(needles, "left_semi"),
            keys,
            text_col,
            needle_col,
        )
        candidates = candidates.unionByName(indexed)
    return candidates.filter(contains(text_col, needle_col))
