"""Quality filtering by weak supervision (Ratner et al., 2016).

Each rule votes for a document, votes against it, or abstains. Rule accuracies are estimated by
expectation-maximisation using only the agreement between rules across the corpus. Documents are
filtered on posterior probability, so a single negative vote need not reject an otherwise good text.

The corpus is scanned once using the DataFrame API. Only the counts of distinct vote combinations
are collected to the driver, which is at most 3 ** k rows for k rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelhouse.llm.frames import text_hash, exclude_documents
from reelhouse.llm.numerics import sigmoid
from reelhouse.llm.text_statistics import text_statistics
from reelhouse.storage.scratch import spill

MAX_RULES = 12
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each estimate is initialised to this value and smoothed towards it with this pseudo-count.
_PRIOR_SHARE = 0.75
_PRIOR_ROWS = 4
_TOLERANCE = 1e-9


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Build a rule that votes -1 if `bad` is true, else 1 if `good` is true, else 0 (abstain)."""
    return when(lit(bad), -1).when(lit(good), 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Return the default rules over the `text_statistics` fields.

    Rules that check for a single defect abstain when it is absent, rather than voting in favour.
    """

    def per_word(count_col: str) -> Column:
        return try_divide(count_col, "n_words")

    def per_line(count_col: str) -> Column:
        return try_divide(count_col, "n_lines")

    function_word_ratio = per_word("n_function_words")
    plain_word_ratio = per_word("n_plain_words")
    finished_line_ratio = per_line("n_finished_lines")
    return {
        "function_words": vote(
            good=function_word_ratio >= 0.1, bad=function_word_ratio < 0.03
        ),
        "plain_words": vote(good=plain_word_ratio >= 0.85, bad=plain_word_ratio < 0.65),
        "finished_lines": vote(
            good=finished_line_ratio >= 0.7, bad=finished_line_ratio < 0.12
        ),
        "word_length": vote(bad=~per_word("word_chars").between(3, 10)),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "letterless_words": vote(bad=per_word("n_letterless_words") > 0.2),
        "capitals": vote(bad=per_word("n_capital_runs") > 0.3),
        "small_vocabulary": vote(bad=col("n_distinct_words") < 2 * sqrt("n_words")),
        "repeated_lines": vote(bad=per_line("n_dup_lines") > 0.3),
        "repeated_passages": vote(bad=per_word("n_repeat_words") > 0.2),
    }


@dataclass(frozen=True)
class LabelModel:
    """Models rules as conditionally independent given the true label, with one accuracy each."""

    prior: float
    accuracies: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
        """Run EM to convergence. Rule accuracies are floored at 0.5 (chance)."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
        pattern_counts = df.groupBy(
            *(rule.alias(name) for name, rule in rules.items())
        ).count()
        table = np.array(sorted(pattern_counts.collect()), float).reshape(
            -1, len(rules) + 1
        )
        # Model the class prior as the accuracy of a rule that always votes in favour.
        votes = np.insert(table[:, :-1], 0, 1, axis=1)
        counts = table[:, -1]
        lower_bounds = np.insert(np.full(len(rules), 0.5), 0, 0)
        accuracies = np.full(len(rules) + 1, _PRIOR_SHARE)
        delta = np.inf
        while delta > _TOLERANCE:
            posterior = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))[:, None]
            n_correct = counts @ (
                (votes > 0) * posterior + (votes < 0) * (1 - posterior)
            )
            n_votes = counts @ (votes != 0) + _PRIOR_ROWS
            updated = np.maximum(
                (n_correct + _PRIOR_ROWS * _PRIOR_SHARE) / n_votes, lower_bounds
            )
            accuracies, delta = updated, np.abs(updated - accuracies).max()
        return cls(float(accuracies[0]), dict(zip(rules, accuracies[1:].tolist())))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability of good quality, given a struct of per-rule votes."""
        log_odds = lit(log(self.prior / (1 - self.prior)))
        for name, accuracy in self.accuracies.items():
            log_odds += votes[name] * log(accuracy / (1 - accuracy))
        return 1 / (1 + exp(-log_odds))


def evaluate_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Evaluate the rules on every row, and return the results and the fitted label model.

    Output columns: `doc_id`, `text_hash`, the text statistics, `votes`, `probability`,
    `base_failed` and `kept`. Texts that are null, empty, too short or too repetitive fail the base
    check and are never kept. Duplicate rows count separately. Empty input yields no rows and a
    model with the initial accuracies.
    """
    rules = default_rules() if rules is None else rules
    stats_cols = inline(array(text_statistics(col("text"))))
    stats_df = spill(docs.select("doc_id", text_hash(), stats_cols))
    model = LabelModel.fit(stats_df, rules)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    votes = struct(*(rule.alias(name) for name, rule in rules.items()))
    results = (
        stats_df.withColumn("votes", votes)
        .withColumn("probability", model.probability(col("votes")))
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("probability") >= min_probability)
        )
    )
    return results, model


def filter_by_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_rules`, preserving all columns."""
    results, _ = evaluate_rules(docs, rules, min_probability)
    return exclude_documents(docs, results.where(~col("kept")))
