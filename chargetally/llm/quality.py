"""Score document quality using weak supervision, without labeled data.

Each rule votes good or bad, or abstains. Expectation-maximisation over the whole corpus estimates how each
rule votes on good and bad documents (Dawid and Skene, 1979). A document's score is the posterior probability
that it is good, so a single unreliable rule does not reject it, as it would if every rule had to pass.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.llm.arrays import (
    changes,
    encode,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    slice_batches,
    split_words,
    segment_sums,
)
from chargetally.llm.corpus import (
    DOCUMENT_KEY,
    attach_results,
    normalize_documents,
    store,
)

BAD, ABSTAIN, GOOD = -1, 0, 1

SYMBOLS = b"#*$%&|<>"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it with
    der die und den von zu das mit nicht ist
    de la le et les des un du qui pour
    el que y en los las por con para se
""".split()
# Regex for each word category, keyed by signal name.
_WORD_KINDS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"^\pP?[\pL\pN](?:['’-]?[\p{Ll}\p{Lo}\pM\pN])*[\p{Pe}\p{Pf}\"']?\pP?$",
    "n_upper_words": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>~^=_]{2}",
}
SIGNALS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_sentence_lines", "n_stop_words", "n_echo_words", *_WORD_KINDS),
)


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL conditions on the `SIGNALS`. Abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters", "n_letter_words < 0.8 * n_words", "n_letter_words > 0.95 * n_words"
    ),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule("capitals", "n_upper_words > 0.3 * n_words", "n_upper_words < 0.05 * n_words"),
    Rule(
        "punctuation_runs",
        "n_noisy_words > 0.15 * n_words",
        "n_noisy_words < 0.02 * n_words",
    ),
    Rule("stop_words", "n_stop_words < 0.03 * n_words", "n_stop_words > 0.1 * n_words"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7.5 * n_words",
    ),
    Rule(
        "sentence_ends",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.7 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.35 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    Rule("echoes", "n_echo_words > 0.2 * n_words", "n_echo_words < 0.05 * n_words"),
)


def _repeated_word_mask(
    word_ids: np.ndarray, bounds: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - 2, 0))
    bigram_ids, _ = encode(
        (parent_indices(bounds)[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids, _ = encode(bigram_ids * vocab_size + word_ids[starts + 2])
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeated = np.zeros(len(word_ids), bool)
    repeated[starts] = repeated[starts + 1] = repeated[starts + 2] = True
    return repeated


def _word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words, bounds = split_words(texts)
    word_ids, vocab = encode(words)
    word_features = {
        "word_chars": pc.utf8_length(vocab),
        "n_stop_words": pc.is_in(pc.ascii_lower(vocab), pa.array(STOP_WORDS)),
        **{
            name: pc.match_substring_regex(vocab, pattern)
            for name, pattern in _WORD_KINDS.items()
        },
    }
    return {
        "n_words": np.diff(bounds),
        "n_repeat_words": segment_sums(
            _repeated_word_mask(word_ids, bounds, len(vocab)), bounds
        ),
        "n_echo_words": segment_sums(
            ~changes(word_ids, parent_indices(bounds)), bounds
        ),
        **{
            name: segment_sums(values.to_numpy(zero_copy_only=False)[word_ids], bounds)
            for name, values in word_features.items()
        },
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_rtrim_whitespace(lines.flatten())
    is_nonblank = pc.not_equal(trimmed, "")
    text_idx = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    line_ids, _ = encode(lines.flatten().filter(is_nonblank))
    endings = pc.utf8_slice_codeunits(trimmed.filter(is_nonblank), -3)
    is_sentence = pc.match_substring_regex(
        endings, r"[^.!?][.!?。][\p{Pf}\"']?$"
    ).to_numpy(zero_copy_only=False)
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(line_ids * len(texts) + text_idx) % len(texts), minlength=len(texts)
    )
    n_sentences = np.bincount(text_idx[is_sentence], minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct,
        "n_sentence_lines": n_sentences,
    }


def _compute_batch_signals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in slice_batches(batches, "text"):
        data, bounds = flatten_bytes(batch["text"])
        n_symbols = np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), bounds))
        counts = {
            "n_symbols": n_symbols,
            **_word_signals(batch["text"]),
            **_line_signals(batch["text"]),
        }
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                **{name: counts[name] for name in SIGNALS},
            }
        )


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return each row's document key and `SIGNALS`, computed over the full text. Null or blank text yields zeros."""
    texts = normalize_documents(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        _compute_batch_signals,
        ", ".join(f"{name} long" for name in [*DOCUMENT_KEY, *SIGNALS]),
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with a `prior` over (bad, good) and P(vote | label) in `chances[label, rule, vote + 1]`."""

    prior: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        max_iterations: int = 500,
        tolerance: float = 1e-9,
    ) -> Self:
        """Fit the model to distinct vote patterns and their document counts.

        Initialization assumes each bad vote divides the odds by ten, which determines which label means good.
        Smoothing with one pseudo-document per label keeps all probabilities above zero and biases them
        toward the rules' intended polarity.
        """
        one_hot_votes = np.eye(3)[votes + 1]
        pseudocounts = np.array([[[0.4, 0.3, 0.3]], [[0.02, 0.18, 0.8]]])
        p_good = 1 / (1 + 10.0 ** ((votes == BAD).sum(axis=1) - 2.5))
        for _ in range(max_iterations):
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("lp,prv->lrv", weights, one_hot_votes) + pseudocounts
            )
            model = cls(
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            log_odds = model._prior_log_odds + np.einsum(
                "prv,rv->p", one_hot_votes, model._vote_log_odds
            )
            prev_p_good = p_good
            p_good = 0.5 + 0.5 * np.tanh(log_odds / 2)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                break
        return model

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.prior[1] / self.prior[0]))

    @property
    def _vote_log_odds(self) -> np.ndarray:
        return np.log(self.chances[1] / self.chances[0])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.prior[:, None, None] * self.chances
        p_correct = joint[0, :, 0] + joint[1, :, 2]
        p_incorrect = joint[0, :, 2] + joint[1, :, 0]
        return p_correct / (p_correct + p_incorrect)

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        evidence = (
            F.get(F.lit(log_odds), votes[i] + 1)
            for i, log_odds in enumerate(self._vote_log_odds.tolist())
        )
        return 1 / (
            1 + F.exp(-reduce(operator.add, evidence, F.lit(self._prior_log_odds)))
        )


def fit_label_model(docs_with_votes: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model to the `votes` of all rows. Only distinct patterns are collected, at most `3 ** n_rules`."""
    patterns = sorted(docs_with_votes.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in patterns], np.int64).reshape(-1, n_rules)
    return LabelModel.fit(votes, np.array([count for _, count in patterns], np.float64))


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's document key, `SIGNALS`, rule `votes`, `quality` (probability of being good) and `kept` flag.

    A text is marked `base_failed` if it has fewer than `min_words` words, as null or blank text does, or if more
    than `max_repeat_percent` of them are in repeated phrases. Any other text is kept if its quality is at least
    `min_quality` or no rule votes bad. Every row, including duplicates and rows with a null `doc_id`, is scored on
    its own full text and contributes to the fit. Other columns are ignored, and empty input returns no rows.
    """
    docs_with_votes = store(
        compute_signals(docs).withColumn(
            "votes", F.array(*(rule.vote() for rule in rules))
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    scored = docs_with_votes.withColumns(
        {
            "quality": fit_label_model(docs_with_votes, len(rules)).posterior(
                F.col("votes")
            ),
            "base_failed": (F.col("n_words") < min_words) | too_repetitive,
        }
    )
    passes_quality = (F.col("quality") >= min_quality) | ~F.array_contains("votes", BAD)
    return scored.withColumn("kept", ~F.col("base_failed") & passes_quality)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, unchanged."""
    rejected = (
        score_quality(docs, rules, min_quality)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return attach_results(docs, store(rejected), "left_anti").select("row.*")
