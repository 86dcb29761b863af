"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are aggregated per source to derive a sampling rate. Each document is emitted ``floor(rate)`` times, plus once
more if its normalised hash is below the fractional part of the rate. The sources table is never collected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from grantwatch.llm.frames import pack, unpack, word_count
from grantwatch.operators.joins import Dimension
from grantwatch.operators.ordering import number_rows
from grantwatch.workspace import materialize, materialize_measured

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53
_SOURCE_KEYS = ("unnamed", "source")


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [], [isnull("source"), col("source")], "rank")
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        ).drop("rank")

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to sources that have a ``source_size`` and a ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each source is capped at ``max_repeats`` times
    its own size, and the excess is redistributed until no source exceeds its cap. Each iteration collects two sums to
    the driver.
    """
    sources, totals = materialize_measured(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = share * (totals["size"] or 0)
    uncapped_weight = totals["weight"]
    size_per_weight = 0.0
    cap = col("source_size") * float(max_repeats)
    capped_size = 0.0
    while (
        uncapped_weight and (budget - capped_size) / uncapped_weight > size_per_weight
    ):
        size_per_weight = (budget - capped_size) / uncapped_weight
        is_capped = col("weight") * size_per_weight >= cap
        sums = zeroifnull(F.sum(when(is_capped, cap))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*sums).first()
    target = least(col("weight") * size_per_weight, cap)
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, "source_size"))}
    )


def _num_copies(trial: Column) -> Column:
    """Return the number of copies to emit for a row's ``rate``, using ``trial`` as the sampling seed."""
    uniform = (
        shiftrightunsigned(xxhash64("lot", trial), 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
    )
    return (floor("rate") + (uniform < col("rate") - floor("rate")).cast("int")).cast(
        "int"
    )


def _with_best_trial(
    targets: DataFrame, sizes: DataFrame, num_trials: int
) -> DataFrame:
    """Add the ``trial`` whose sampled size is closest to each source's target."""
    rates = Dimension(targets, _SOURCE_KEYS)
    sampled_sizes = array(
        [F.sum(col("size") * _num_copies(lit(trial))) for trial in range(num_trials)]
    )
    trial_results = (
        rates.join_to(sizes).groupBy(*targets.columns).agg(sampled_sizes.alias("taken"))
    )
    errors = transform(
        "taken",
        lambda total, trial: struct(F.abs(total - col("target")), trial.alias("trial")),
    )
    return trial_results.withColumn("trial", array_min(errors)["trial"]).drop("taken")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
    num_trials: int = 16,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size``, ``target`` and ``rate``, and its number of ``copies``.

    ``size`` defaults to the word count; pass a token count to mix by tokens. Null sizes count as 0, and a null source
    is treated as a separate source. Sources with zero size or weight get no copies. Duplicate rows are counted
    separately and get the same number of copies.

    Sampling of the extra copy hashes ``seed``, ``doc_id`` and the text, so it is deterministic across reruns and task
    retries. A few long documents can push a small source far from its target, so each source uses the best of
    ``num_trials`` seeds.
    """
    packed = pack(
        docs,
        source=col("source").cast("string"),
        size=zeroifnull(word_count() if size is None else size).cast("bigint"),
        lot=xxhash64(lit(seed), "doc_id", "text"),
    )
    sizes = materialize(packed.drop("row"))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    # Use null-safe join keys so that rows with a null source still match.
    join_keys = dict(zip(_SOURCE_KEYS, (isnull("source"), coalesce("source", lit("")))))
    targets = compute_source_targets(
        weighting(sources), share, max_repeats
    ).withColumns(join_keys)
    rates = Dimension(
        _with_best_trial(targets, sizes.withColumns(join_keys), num_trials),
        _SOURCE_KEYS,
    )
    return unpack(
        rates.join_to(packed.withColumns(join_keys)),
        **{name: col(name) for name in ("size", "source_size", "target", "rate")},
        copies=_num_copies(col("trial")),
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
