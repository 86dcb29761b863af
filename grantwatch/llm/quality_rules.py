"""Weakly supervised quality filtering that combines rule votes instead of requiring every rule to pass.

Each rule labels a text as good or bad, or abstains. Expectation-maximisation over the votes for the whole corpus
estimates each rule's accuracy without ground-truth labels. Texts are then filtered on their probability of being good.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, try_divide, when

from grantwatch.llm.frames import pack, unpack
from grantwatch.llm.label_model import (
    ABSTAIN,
    NO,
    YES,
    LabelModel,
    count_votes,
    fit_label_model,
)
from grantwatch.llm.structure import COUNTS, text_counts


class Rule(NamedTuple):
    """A labelling function that applies two thresholds to the ratio ``count / per``.

    Votes ``YES`` at or beyond ``good``, ``NO`` strictly beyond ``bad``, and abstains in between.
    """

    name: str
    count: str
    per: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the rule's vote for a row of counts, abstaining if the denominator is zero or null."""
        scaled_ratio = (try_divide(self.count, self.per) - self.good) / (
            self.bad - self.good
        )
        return (
            when(scaled_ratio <= 0, YES).when(scaled_ratio > 1, NO).otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    Rule("words without letters", "n_letterless_words", "n_words", good=0.05, bad=0.2),
    Rule("piled-up punctuation", "n_noisy_words", "n_words", good=0.05, bad=0.2),
    Rule("capitals", "n_capitals", "word_chars", good=0.1, bad=0.3),
    Rule("digits", "n_digits", "word_chars", good=0.05, bad=0.3),
    Rule("word length", "word_chars", "n_words", good=7, bad=10),
    Rule("function words", "n_short_words", "n_words", good=0.15, bad=0.08),
    Rule("repeated lines", "n_dup_lines", "n_lines", good=0.1, bad=0.3),
    Rule("repeated phrases", "n_repeat_words", "n_words", good=0.2, bad=0.5),
    Rule("one dominant word", "n_top_word", "n_words", good=0.1, bad=0.25),
)


def _with_votes(
    docs: DataFrame, rules: Sequence[Rule], min_words: int, max_repeat_percent: int
) -> DataFrame:
    with_counts = pack(docs, counts=text_counts()).select("row", "counts.*")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return with_counts.withColumns(
        {
            "base_failed": (col("n_words") < min_words) | is_repetitive,
            "votes": array([rule.vote() for rule in rules]),
        }
    )


def fit_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on every text that passes the base filter.

    Fitting is initialised with a soft all-must-pass filter: each ``NO`` vote halves a text's probability of being good.
    """
    with_votes = _with_votes(docs, rules, min_words, max_repeat_percent)
    vote_counts = count_votes(
        with_votes, when(~col("base_failed"), col("votes")), len(rules)
    )
    return fit_label_model(
        vote_counts, 0.5 ** np.count_nonzero(vote_counts.votes == NO, axis=1)
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Add the text counts, the rules' ``votes``, ``quality_probability``, and the ``base_failed`` and ``kept`` flags.

    A text fails the base filter if it has fewer than ``min_words`` words (including null and empty texts), or if more
    than ``max_repeat_percent`` of its words are in repeated trigrams. Any other text is kept if and only if its
    probability is at least ``min_probability``. If no ``model`` is given, one is fitted on ``docs``, with duplicate
    rows counted separately.
    """
    model = model or fit_rules(docs, rules, min_words, max_repeat_percent)
    with_votes = _with_votes(docs, rules, min_words, max_repeat_percent)
    scored = with_votes.withColumn(
        "quality_probability", model.posterior_column(col("votes"))
    )
    meets_threshold = col("quality_probability") >= min_probability
    output_columns = {
        name: col(name)
        for name in (*COUNTS, "votes", "quality_probability", "base_failed")
    }
    return unpack(scored, **output_columns, kept=~col("base_failed") & meets_threshold)
