"""Toxicity labelling functions (voters): predefined lexicons and patterns, and lexicons induced from a few labels."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log, zeroifnull

from grantwatch.llm.arrays import Ragged, run_start_mask
from grantwatch.llm.frames import iter_chunks
from grantwatch.llm.label_model import ABSTAIN, NO, YES
from grantwatch.llm.texts import extract_terms
from grantwatch.operators.ordering import top_n_per_group
from grantwatch.workspace import materialize_measured

WHOLE_WORDS = 0

# Log-likelihood ratio thresholds for adding an entry to an induced lexicon, and for that lexicon to vote toxic.
_MIN_SURPRISAL = {"strict": 12.0, "lenient": 7.0}
_MARGIN = 4.0
_INDUCTION_BYTES = 2**21


class TokenizedTexts:
    """A chunk of texts whose words are dictionary-encoded as indices into the chunk's vocabulary."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.tokens = extract_terms(texts)
        encoded = self.tokens.strings().dictionary_encode()
        self.words = Ragged(
            encoded.indices.to_numpy().astype(np.intp), self.tokens.offsets
        )
        self._forms = {WHOLE_WORDS: encoded.dictionary}

    def vocabulary(self, stem_length: int) -> pa.Array:
        """Return the chunk's distinct words, either whole or truncated to ``stem_length`` characters."""
        if stem_length not in self._forms:
            self._forms[stem_length] = pc.utf8_slice_codeunits(
                self._forms[WHOLE_WORDS], 0, stem_length
            )
        return self._forms[stem_length]


class Lexicon(NamedTuple):
    """Votes toxic if hits >= ``least + per_word * word_count``. Otherwise abstains, or votes clean if ``clears``."""

    name: str
    entries: Sequence[str]
    stem_length: int = WHOLE_WORDS
    least: float = 1.0
    per_word: float = 0.0
    clears: bool = False

    def excess(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each text's margin: its hit count minus the threshold."""
        in_lexicon = pc.is_in(
            tokenized.vocabulary(self.stem_length), pa.array(self.entries, pa.string())
        )
        hits = tokenized.words.sums(
            in_lexicon.to_numpy(zero_copy_only=False)[tokenized.words.values]
        )
        return hits - self.least - self.per_word * tokenized.words.sizes


class Pattern(NamedTuple):
    """Votes toxic if a regular expression (RE2 syntax) matches."""

    name: str
    expression: str
    clears: bool = False

    def excess(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each text's margin: 0 if the pattern matches, otherwise -1."""
        return (
            pc.match_substring_regex(tokenized.texts, self.expression).to_numpy(
                zero_copy_only=False
            )
            - 1.0
        )


Voter = Lexicon | Pattern

# Common English abusive terms by category. Induced lexicons cover other languages and corpus-specific slang.
_INSULTS = (
    "dumb",
    "fool",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "stupid",
)
_CONTEMPT = (
    "despicable",
    "disgusting",
    "filth",
    "pathetic",
    "scum",
    "subhuman",
    "vermin",
    "worthless",
)
_PROFANITY = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "crap",
    "fuck",
    "fucking",
    "shit",
)
_ABUSE_REGEX = "|".join(_INSULTS + _CONTEMPT)

DEFAULT_VOTERS: tuple[Voter, ...] = (
    Lexicon("insults", _INSULTS),
    Lexicon("contempt", _CONTEMPT),
    Lexicon("profanity", _PROFANITY),
    Lexicon(
        "sustained abuse", _INSULTS + _CONTEMPT + _PROFANITY, least=1.5, per_word=0.001
    ),
    Pattern(
        "personal attack",
        rf"(?i)\byou(?:'re| are)?(?: an?| so| such an?)? (?:{_ABUSE_REGEX})\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|go to hell|shut up|i hate you)\b",
    ),
    Pattern(
        "masked profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*$]{2}hole)"
    ),
)


def compute_voter_margins(
    tokenized: TokenizedTexts, voters: Sequence[Voter]
) -> np.ndarray:
    """Return a margin matrix with one row per text and one column per voter. A non-negative margin means toxic."""
    return np.column_stack([voter.excess(tokenized) for voter in voters])


def votes(margins: np.ndarray, voters: Sequence[Voter]) -> np.ndarray:
    """Convert the margins from :func:`compute_voter_margins` into votes."""
    return np.where(
        margins >= 0, YES, [NO if voter.clears else ABSTAIN for voter in voters]
    ).astype(np.int8)


def _deduplicate_pairs(
    row_ids: np.ndarray, entry_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((row_ids << 32) | entry_ids)
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _count_entries(
    chunk: pa.RecordBatch, stem_lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Count each word or stem's occurrences in ``toxic`` and ``clean`` texts, and the toxic ``texts`` containing it.

    ``sightings`` counts the distinct (toxic text, word) pairs for each stem.
    """
    tokenized = TokenizedTexts(chunk["text"])
    row_ids = tokenized.words.owners
    word_ids = tokenized.words.values
    is_toxic = chunk["target"].to_numpy()[row_ids] > 0.5
    toxic_row_ids, toxic_word_ids = _deduplicate_pairs(
        row_ids[is_toxic], word_ids[is_toxic]
    )
    for stem_length in stem_lengths:
        stems = tokenized.vocabulary(stem_length).dictionary_encode()
        word_to_entry, num_entries = stems.indices.to_numpy(), len(stems.dictionary)
        ids_by_metric = {
            "toxic": word_to_entry[word_ids[is_toxic]],
            "clean": word_to_entry[word_ids[~is_toxic]],
            "texts": _deduplicate_pairs(toxic_row_ids, word_to_entry[toxic_word_ids])[
                1
            ],
            "sightings": word_to_entry[toxic_word_ids],
        }
        counts = {
            name: np.bincount(entry_ids, minlength=num_entries)
            for name, entry_ids in ids_by_metric.items()
        }
        yield pa.record_batch(
            {
                "stem_length": np.full(num_entries, stem_length),
                "entry": stems.dictionary,
            }
            | counts
        )


def _calibrate_lexicon(
    name: str, stem_length: int, rows: list, toxic_words: int, clean_words: int
) -> Lexicon:
    """Build a lexicon that votes toxic when the toxic-to-clean log-likelihood ratio of its hits reaches ``_MARGIN``.

    Entries were selected for being rare in clean texts, so their clean counts get add-one smoothing. Toxic counts are
    capped at three times ``sightings`` so that a text repeating one word cannot dominate the toxic rate.
    """
    toxic_rate = sum(min(row.toxic, 3 * row.sightings) for row in rows) / toxic_words
    clean_rate = min(sum(row.clean + 1 for row in rows) / clean_words, toxic_rate / 2)
    log_ratio = math.log(toxic_rate / clean_rate)
    entries = sorted(row.entry for row in rows)
    return Lexicon(
        name,
        entries,
        stem_length,
        _MARGIN / log_ratio,
        (toxic_rate - clean_rate) / log_ratio,
        clears=True,
    )


def induce_lexicons(
    sample: DataFrame,
    stem_lengths: Sequence[int] = (WHOLE_WORDS, 4, 5, 6, 7),
    max_entries: int = 500,
) -> list[Lexicon]:
    """Learn lexicons of the words, and the stems of each length, that indicate toxicity in a labelled sample.

    An entry qualifies if it is significantly overrepresented in toxic texts. Each length gets a strict and a lenient
    lexicon of at most ``max_entries`` entries. Returns an empty list unless the sample has both toxic and clean texts.
    """

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _INDUCTION_BYTES):
            yield from _count_entries(chunk, stem_lengths)

    schema = "stem_length bigint, entry string, toxic bigint, clean bigint, texts bigint, sightings bigint"
    sums = {
        name: F.sum(name).alias(name)
        for name in ("toxic", "clean", "texts", "sightings")
    }
    counts = (
        sample.mapInArrow(count_entries, schema)
        .groupBy("stem_length", "entry")
        .agg(*sums.values())
    )
    counts, totals = materialize_measured(counts, **sums)
    if not totals["toxic"] or not totals["clean"]:
        return []
    toxic_words, clean_words = (
        totals[name] // len(stem_lengths) for name in ("toxic", "clean")
    )
    expected = toxic_words / (toxic_words + clean_words)
    observed = expr("sightings / (sightings + clean)")
    clean_llr = zeroifnull(col("clean") * log((1 - observed) / (1 - expected)))
    llr = col("sightings") * log(observed / expected) + clean_llr
    candidates = (
        counts.withColumn("surprise", llr)
        .filter("texts > 1")
        .filter(observed >= (1 + expected) / 2)
    )
    qualified = candidates.filter(col("surprise") >= min(_MIN_SURPRISAL.values()))
    ranked = top_n_per_group(
        qualified, ["stem_length"], [desc("surprise"), "entry"], max_entries, "rank"
    ).collect()
    lexicons = []
    for stem_length in stem_lengths:
        for tier, threshold in _MIN_SURPRISAL.items():
            if rows := [
                row
                for row in ranked
                if row.stem_length == stem_length and row.surprise >= threshold
            ]:
                name = (
                    f"{tier} stems of {stem_length}" if stem_length else f"{tier} words"
                )
                lexicons.append(
                    _calibrate_lexicon(
                        name, stem_length, rows, toxic_words, clean_words
                    )
                )
    return lexicons
