"""Tests for the built-in queries and the pipeline on a sample corpus."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from grantwatch.definitions import get_query_sql
from grantwatch.llm import queries
from grantwatch.workspace import materialize
from tests.llm.support import (
    generate_low_quality_text,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.001")


def read_column_by_doc_id(corpus_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{corpus_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def test_basic_counts_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(get_query_sql("text_counts"))
        assert rows(
            queries.rule_verdicts(spark, sample), *expected.columns
        ) == to_multiset(expected.fetchall())


def test_tokenization_round_trips_every_text(spark, sample):
    texts = read_column_by_doc_id(sample, "documents", "text")
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    assert rows(
        queries.token_digests(spark, sample), "doc_id", "decoded_sha256"
    ) == to_multiset(digests.items())


@pytest.mark.parametrize(
    ("query", "answer", "truth", "fold", "folds"),
    [
        (queries.quality_scores, "predicted", ("labels", "quality"), 0, 5),
        (queries.toxicity_scores, "predicted", ("labels", "toxic"), 2, 4),
        (queries.predicted_languages, "lang_pred", ("documents", "lang"), 2, 4),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy_meets_threshold(
    spark, data_dir, query, answer, truth, fold, folds
):
    corpus_dir = str(data_dir / "sf0.01")
    records = query(spark, corpus_dir).collect()
    labels = read_column_by_doc_id(corpus_dir, *truth)
    assert all(
        record.held_out == (zlib.crc32(b"%d" % record.doc_id) % folds == fold)
        for record in records
    )
    test_records = [
        record for record in records if record.held_out and record.doc_id in labels
    ]
    match_counts = Counter(
        record[answer] == labels[record.doc_id] for record in test_records
    )
    assert match_counts[True] >= 0.96 * match_counts.total() > 0


def test_each_stage_processes_previous_stage_output(spark, sample):
    shared_passage = generate_prose(1, 60)
    texts = [generate_prose(seed, 200) for seed in range(2, 8)]
    texts_by_id = {
        1: texts[0],
        2: generate_low_quality_text(2, 200),
        3: texts[0] + " more",
        4: f"{texts[1]}<{shared_passage}",
        5: f"{shared_passage}>{texts[2]}",
        6: shared_passage,
        7: None,
        8: "",
        9: generate_prose(9, 20_000),
        None: texts[3],
    }
    records = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*texts_by_id.items(), (1, texts[0])]
    ]
    docs = (
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records))
        .withColumn("score", lit("own"))
        .coalesce(2)
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, sample))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect() if row.text))
    assert ids_by_stage[:2] == [
        Counter([1, 1, 3, 4, 5, 6, 9, None]),
        Counter([1, 4, 5, 6, 9, None]),
    ]
    assert ids_by_stage[2] == ids_by_stage[3] == Counter([1, 4, 5, 9, None])
    expected_trimmed = [
        (4, texts[1] + "<", len(texts[1]) + 1),
        (5, ">" + texts[2], len(texts[2]) + 1),
    ]
    assert rows(
        docs.filter("doc_id IN (4, 5)"), "doc_id", "text", "n_chars"
    ) == to_multiset(expected_trimmed)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sample).collect()
    assert len(encoded) == docs.count() and preserves_conflicting_columns(encoded)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) and row.score == "own"
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
