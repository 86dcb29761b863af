"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from grantwatch.operators import joins
from grantwatch.operators.graph import connected_components, find_reachable_pairs
from grantwatch.operators.joins import Dimension, join_stored_table, salted_join
from grantwatch.operators.ordering import (
    number_by_buckets,
    number_rows,
    with_running_aggregate,
    top_n_per_group,
    with_next_time,
)
from grantwatch.operators.sets import (
    find_candidate_pairs,
    deduplicate_sets,
    find_similar_sets,
)
from grantwatch.operators.sizing import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    broadcast_if_small,
    fits_one_task,
    is_broadcastable_table,
)
from grantwatch.operators.substrings import join_containing
from grantwatch.operators.versions import diff_sets, find_version_ranges
from grantwatch.workspace import materialize
from tests.support import to_multiset, make_df, after_noon, rows, values


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def group_by_key(records):
    sorted_records = sorted(records, key=lambda record: (str(record[0]), record[1]))
    return [
        list(group)
        for _, group in groupby(sorted_records, key=lambda record: record[0])
    ]


def shortest_paths(edges) -> dict:
    """Return the hop count for each reachable pair, using breadth-first search from every node."""
    distances = {}
    for start in {source for source, _ in edges}:
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            hops += 1
            visited |= frontier
            distances |= {(start, node): hops for node in frontier}
    return distances


@pytest.fixture
def skewed():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            rng.choice([7, 7, rng.randrange(50)]),
        )
        for _ in range(300)
    ]


def test_row_numbers_continue_from_existing_max_without_gaps(any_spark, skewed):
    existing_df = make_df(
        any_spark, "key string, n long", [("hot", 2**40), ("hot", 5), ("gone", 3)]
    )
    numbered_df = number_rows(
        make_df(any_spark, "key string, v int", skewed),
        ["key"],
        [col("v")],
        "n",
        existing_df,
        "size",
    )
    expected = [
        (key, v, number + (2**40 if key == "hot" else 0), len(group))
        for group in group_by_key(skewed)
        for number, (key, v) in enumerate(group, 1)
    ]
    assert rows(numbered_df, "key", "v", "n", "size") == to_multiset(expected)


def test_row_numbering_distributes_identical_rows_across_tasks(spark_as_if_huge):
    duplicates_df = spark_as_if_huge.range(0, 900, 1, 9).selectExpr(
        "id DIV 1000 AS key", "id DIV 1000 AS v"
    )
    numbered_df = number_rows(duplicates_df, ["key"], [col("v")], "n")
    assert values(numbered_df, "n") == list(range(1, 901))
    rows_per_file_df = (
        spark_as_if_huge.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) <= 400


@pytest.mark.parametrize(("combine", "step"), [(F.sum, int.__add__), (F.min, min)])
def test_running_aggregates_carry_across_partitions(any_spark, skewed, combine, step):
    records = [(key, time, v) for time, (key, v) in enumerate(skewed)]
    result_df = with_running_aggregate(
        make_df(any_spark, "key string, t int, v long", records),
        ["key"],
        [col("t")],
        combine,
        "v",
        "so_far",
    )
    expected = [
        (*record, running_value)
        for group in group_by_key(records)
        for record, running_value in zip(
            group, accumulate((v for *_, v in group), step)
        )
    ]
    assert rows(result_df) == to_multiset(expected)


def test_next_time_is_earliest_strictly_later_timestamp(any_spark, skewed):
    records = [(key, after_noon(minutes=v)) for key, v in skewed]
    left_rows = records[:200]
    right_rows = records[200:]
    input_dfs = (
        make_df(any_spark, "key string, t timestamp_ntz", input_rows)
        for input_rows in (left_rows, right_rows)
    )
    expected = [
        (key, t, min((u for k, u in right_rows if k == key and u > t), default=None))
        for key, t in left_rows
    ]
    assert rows(with_next_time(*input_dfs, ["key"], "t", "next")) == to_multiset(
        expected
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, skewed, capsys):
    top_df = top_n_per_group(
        make_df(spark, "key string, v int", skewed), ["key"], ["v"], 2, "position"
    )
    assert rows(top_df, "key", "v") == to_multiset(
        record for group in group_by_key(skewed) for record in group[:2]
    )
    assert "Partial" in next(
        line
        for line in reversed(get_explain_output(top_df, capsys).splitlines())
        if "WindowGroupLimit" in line
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_as_if_huge, skewed, how):
    facts_df = make_df(spark_as_if_huge, "key string, v int", skewed)
    lookup_df = make_df(
        spark_as_if_huge,
        "key string, w int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("b", 5)],
    )
    assert rows(salted_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["id DIV 1000", "nullif(id DIV 1000, 0)"])
def test_salted_join_distributes_hot_key_across_partitions(spark_as_if_huge, key):
    facts_df = spark_as_if_huge.range(0, 900, 1, 30).selectExpr(f"{key} AS key")
    joined_df = salted_join(
        facts_df,
        make_df(spark_as_if_huge, "key long, w int", [(0, 1)]),
        ["key"],
        "left",
    )
    rows_per_task = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 900 and max(rows_per_task) < 600


def test_salted_join_to_stored_table_allows_predicate_pushdown(
    spark_as_if_huge, tmp_path, capsys
):
    spark_as_if_huge.range(200).selectExpr(
        "id", "nullif(id % 3, 2) AS key"
    ).write.parquet(str(tmp_path / "facts"))
    facts_df = spark_as_if_huge.read.parquet(str(tmp_path / "facts"))
    lookup_df = spark_as_if_huge.range(1).toDF("key")
    joined_df = join_stored_table(facts_df, lookup_df, ["key"]).filter("id > 190")
    assert values(joined_df, "id") == [192, 195, 198]
    assert all(
        fragment in get_explain_output(joined_df, capsys)
        for fragment in ("_salt#", "GreaterThan(id,190)")
    )


def test_broadcasts_only_inputs_known_to_be_small(spark, spark_as_if_huge, capsys):
    for session, is_small in ((spark, True), (spark_as_if_huge, False)):
        joined_df = Dimension(session.range(3), ["id"]).join_to(session.range(10))
        assert ("_salt#" not in get_explain_output(joined_df, capsys)) == is_small
    large_df = spark.range(10**9)
    assert "Broadcast" not in get_explain_output(
        large_df.join(broadcast_if_small(spark.range(10**8)), "id"), capsys
    )
    assert fits_one_task(spark.range(10)) and not fits_one_task(
        spark.range(10).union(large_df.filter("id < 3"))
    )


def test_diffs_and_version_ranges_match_set_operations(any_spark):
    rng = random.Random(6)
    records = [
        (rng.choice([None, *"abcdefg"]), rng.choice([1, 2, 3, 4, 6, 7]))
        for _ in range(45)
    ]
    versions_df = make_df(any_spark, "item string, version int", records)
    version_pairs = {2: 1, 3: 2, 5: 4, 7: 5}

    def get_items(version):
        return {item for item, item_version in records if item_version == version}

    assert rows(
        diff_sets(versions_df, "version", version_pairs),
        "item",
        "run_id",
        "permission_change",
    ) == to_multiset(
        (item, new, "GRANT" if item in get_items(new) else "REVOKE")
        for new, old in version_pairs.items()
        for item in get_items(new) ^ get_items(old)
    )
    ranges = find_version_ranges(versions_df, "version", "since", "until").collect()
    assert to_multiset(
        (item, version)
        for item, start, end in ranges
        for version in range(start, end + 1)
    ) == to_multiset(set(records))
    assert not any(
        item in get_items(start - 1) | get_items(end + 1) for item, start, end in ranges
    )


def test_reachability_matches_breadth_first_search(any_spark):
    rng = random.Random(2)
    graphs = {
        "chain": list(pairwise(range(21))),
        "loop": [(1, 2), (2, 3), (3, 1), (3, 3), (0, 1), (0, 1)],
        "tangle": [(rng.randrange(30), rng.randrange(30)) for _ in range(90)],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    reachable_df = find_reachable_pairs(
        make_df(any_spark, "graph string, source int, target int", edges), ["graph"]
    )
    expected = [
        (name, *endpoints, hops)
        for name, graph in graphs.items()
        for endpoints, hops in shortest_paths(graph).items()
    ]
    assert rows(reachable_df) == to_multiset(expected)


def test_components_match_breadth_first_search(any_spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(100, 140)),
        *((250, leaf) for leaf in range(230, 270)),
        *((rng.randrange(80), rng.randrange(80)) for _ in range(50)),
        (999, 999),
    ]
    component_ids = {}
    for node, reachable_node in shortest_paths([*edges, *((b, a) for a, b in edges)]):
        component_ids[node] = min(component_ids.get(node, node), reachable_node)
    assert rows(
        connected_components(make_df(any_spark, "source long, target long", edges))
    ) == to_multiset(component_ids.items())


def test_substring_join_is_exact_in_sparse_and_dense_groups(any_spark):
    rng = random.Random(4)

    def make_random_string(length_limit):
        return "".join(rng.choices("aab%\n🔑", k=rng.randrange(length_limit)))

    texts = [(rng.randrange(3), make_random_string(40)) for _ in range(60)] * 2
    needles = (
        [(0, make_random_string(10)) for _ in range(150)]
        + [(0, text[3:14]) for _, text in texts]
        + [(1, "ab"), (1, "ab")]
    )
    matches_df = join_containing(
        make_df(any_spark, "key int, text string", texts),
        make_df(any_spark, "key int, needle string", needles),
        ["key"],
        "text",
        "needle",
        direct_limit=5,
    )
    expected = [
        (key, text, needle)
        for key, text in texts
        for k, needle in set(needles)
        if k == key and needle in text
    ]
    assert rows(matches_df, "key", "text", "needle") == to_multiset(expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_similar_sets_match_brute_force_jaccard(any_spark, threshold):
    rng = random.Random(5)
    items_by_owner = {}
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 10, 14, 30):
        base_items = rng.sample(range(40), size)
        for variant in range(8):
            items_by_owner[f"{size}/{variant}"] = {
                *base_items[rng.randrange(min(3, size)) :],
                *rng.sample(range(40), rng.randrange(3)),
            }
    records = [
        (owner, item) for owner, items in items_by_owner.items() for item in items
    ] * 2
    sets = deduplicate_sets(
        make_df(any_spark, "owner string, item int", records), ["owner"], ["item"]
    )
    items_by_set_id = {
        row.set_id: frozenset(items_by_owner[row.owner])
        for row in sets.owners.collect()
    }
    assert len(items_by_set_id) == len(
        {frozenset(items) for items in items_by_owner.values()}
    )

    actual = Counter(
        (
            frozenset({items_by_set_id[row.set_a], items_by_set_id[row.set_b]}),
            row.shared,
            row.similarity,
        )
        for row in find_similar_sets(sets.elements, threshold).collect()
    )
    expected = Counter(
        (frozenset({a, b}), len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(items_by_set_id.values(), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    )
    assert len(expected) > 30
    assert actual == expected


def test_distinct_sets_of_frequent_elements_yield_few_candidates_with_high_recall(
    spark_as_deployed,
):
    rng = random.Random(8)
    threshold = Fraction(4, 5)
    candidates_per_set = []
    for num_sets in (400, 3200):
        samples = [rng.sample(range(60), 20) for _ in range(num_sets)]
        item_sets = [sample[:18] for sample in samples] + [
            sample[2:] for sample in samples[: num_sets // 20]
        ]
        records = [
            (owner, element)
            for owner, elements in enumerate(item_sets)
            for element in elements
        ]
        sets = deduplicate_sets(
            make_df(spark_as_deployed, "owner int, item int", records),
            ["owner"],
            ["item"],
        )
        candidates_per_set.append(
            find_candidate_pairs(sets.elements, threshold).count() / num_sets
        )
    assert max(candidates_per_set) < 0.15
    assert find_similar_sets(sets.elements, threshold).count() >= 0.98 * (
        num_sets // 20
    )


def test_hot_key_detection_does_not_cap_number_of_keys(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, 2)
    assert (
        joins._find_hot_keys(
            session.range(36_000).selectExpr("id % 12000 AS key"), ["key"]
        ).count()
        == 12_000
    )


def test_broadcast_check_uses_row_data_size_not_file_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 1_000_000)
    compressible_df = materialize(
        session.range(50_000, numPartitions=1).selectExpr("repeat('x', 100) AS text")
    )
    assert not is_broadcastable_table(compressible_df) and is_broadcastable_table(
        compressible_df.limit(100)
    )


@pytest.mark.parametrize("bucket_rows", [4, 30])
def test_bucketed_row_numbering_is_independent_of_bucket_size(
    spark_as_if_huge, bucket_rows
):
    items_df = make_df(
        spark_as_if_huge,
        "key int, item int",
        [(item % 7 // 6, item) for item in reversed(range(60))],
    )
    existing_df = make_df(spark_as_if_huge, "key int, n bigint", [(0, 100)])
    numbered_df = number_by_buckets(
        items_df,
        ["key"],
        expr(f"item DIV {bucket_rows}"),
        [col("item")],
        "n",
        existing_df,
    )
    expected = [
        (item, 1 + item // 7 if item % 7 == 6 else 101 + item - item // 7)
        for item in range(60)
    ]
    assert rows(numbered_df, "item", "n") == to_multiset(expected)
