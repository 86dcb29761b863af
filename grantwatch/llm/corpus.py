"""Document key assignment and exact duplicate detection, the first stage of every deduplication operator.

Only one copy of each text is passed to the expensive downstream stages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from grantwatch.llm.frames import pack
from grantwatch.operators.joins import Dimension, salted_join
from grantwatch.workspace import materialize, materialize_measured

_NULL_ID = 2**63 - 1
_DIGEST_EXPR = "unhex(left(sha2(text, 256), 32))"


class Corpus:
    """A collection of documents keyed by ``doc``, which is normally their ``doc_id``.

    Null ids map to the maximum bigint. Different texts that share an id each get a hash-based surrogate key. Rows
    with the same id and text share a key and count as duplicates. Text is cast to binary, with null treated as empty.

    ``copies`` lists every ``doc`` whose text appears in multiple rows, along with ``first``, the smallest key for
    that text.
    """

    def __init__(self, df: DataFrame):
        self._rows = pack(df, doc=coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID)))
        self._text = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
        digests_df = self._texts().selectExpr(
            "doc", f"{_DIGEST_EXPR} AS digest", "length(text) AS size"
        )
        digests_df, metrics = materialize_measured(
            digests_df, n=count("*"), size=F.sum("size")
        )
        self.rows = metrics["n"]
        self.total_bytes = metrics["size"] or 0
        ids_df = digests_df.groupBy("doc").agg(
            expr("min(xxhash64(digest)) <> max(xxhash64(digest)) AS shared")
        )
        id_count, conflict_count = ids_df.agg(count("*"), count_if("shared")).first()
        self._has_repeated_ids = id_count < self.rows
        if conflict_count:
            digests_df = self._separate(
                digests_df, Dimension(ids_df.filter("shared"), ["doc"])
            )
        counts_df = digests_df.groupBy("digest").agg(
            F.min("doc").alias("first"), count("*").alias("rows")
        )
        duplicates_df = salted_join(
            digests_df, counts_df.filter("rows > 1"), ["digest"]
        ).select("doc", "first", "size")
        self.copies = materialize(self.once_per_doc(duplicates_df))
        self._later_copies = Dimension(
            self.copies.filter("doc <> first").select("doc"), ["doc"]
        )

    def _texts(self) -> DataFrame:
        return self._rows.select("doc", self._text.alias("text"))

    def _separate(self, digests_df: DataFrame, conflicting_ids: Dimension) -> DataFrame:
        """Assign surrogate keys to texts with conflicting ids, in both the corpus rows and the returned digests."""
        key = (
            when(col("shared"), xxhash64("doc", "digest"))
            .otherwise(col("doc"))
            .alias("doc")
        )
        rows_df = self._rows.withColumn("text", self._text).selectExpr(
            "row", "doc", f"{_DIGEST_EXPR} AS digest"
        )
        self._rows = conflicting_ids.join_to(rows_df, "left").select("row", key)
        return conflicting_ids.join_to(digests_df, "left").select(key, "digest", "size")

    def once_per_doc(self, df: DataFrame) -> DataFrame:
        """Deduplicate by ``doc``, skipping the shuffle when the corpus has no duplicate ids."""
        return df.dropDuplicates(["doc"]) if self._has_repeated_ids else df

    def distinct_texts(self) -> DataFrame:
        """Return ``doc`` and ``text`` for each distinct text, keeping the copy with the smallest key."""
        return self.once_per_doc(self._later_copies.join_to(self._texts(), "left_anti"))

    def texts_of(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc`` and ``text`` for each document in ``keys_df``."""
        return self.once_per_doc(
            Dimension(keys_df.select("doc").distinct(), ["doc"]).join_to(
                self._texts(), "left_semi"
            )
        )

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Return every input ``row`` with its ``doc`` and ``text``, left-joined to ``results_df``.

        ``results_df`` must have at most one row per ``doc``.
        """
        return (
            Dimension(results_df, ["doc"])
            .join_to(self._rows, "left")
            .withColumn("text", self._text)
        )
