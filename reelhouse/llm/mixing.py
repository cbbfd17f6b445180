"""Resample sources to target token counts using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. Among all rates up to
`max_copies` that meet every source's target, entropy balancing picks those closest to one copy each
in relative entropy. The solution is an exponential tilt,
`min(max_copies, exp(multiplier * size ** tilt))`, whose multipliers minimise a convex dual. Each
document has one source, so the dual's Hessian is diagonal and a Newton step takes a single
aggregation for any number of sources.

Uses only native DataFrame operations: no Python UDFs, and sources are not collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.frames import (
    let,
    with_prefix_sums,
    deterministic_uniform,
    unique_column_name,
    split_on_whitespace,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.storage.scratch import delete_spilled_tables, spill, spill_and_measure

# A source has converged when its expected token count is within this relative tolerance of its
# target, or within half a token.
_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class MixSettings:
    budget: float = 1.5
    """Token budget of the mix, as a multiple of the corpus token count."""
    max_copies: int = 2
    tilt: float = 0.5
    """How strongly document size affects the sampling rate. At 1 the entropy weights documents
    equally, so a few long ones absorb the adjustment. At 0 it weights tokens equally, so each
    source has a uniform rate."""
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1 or not 0 <= self.tilt <= 1:
            raise ValueError(
                "need budget >= 0, max_copies >= 1 and a tilt between 0 and 1"
            )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _sampling_rate(size: Column, multiplier: Column, settings: MixSettings) -> Column:
    exponent = multiplier * F.pow(size, settings.tilt)
    return (
        when((size <= 0) | multiplier.isNull(), 0.0)
        .when(exponent >= log(settings.max_copies), float(settings.max_copies))
        .otherwise(exp(exponent))
    )


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto order sampling priority (Rosén, 1997). Lower values are rounded up first.

    A larger fractional part lowers the value. Null for integer rates, which are never rounded up.
    """
    fraction = rate - floor(rate)
    return try_divide(draw / (1 - draw) * (1 - fraction), fraction)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
    weight = lit([float(w) for w in weights])[(col("rank") % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by `weight`, iteratively redistributing any excess over a source's cap."""
    weight = col("weight")
    token_cap = col("source_size") * float(settings.max_copies)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= token_cap
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            zero_if_null(F.sum("source_size")),
            count_if(is_capped),
            zero_if_null(F.sum(when(is_capped, col("source_size")))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(token_cap, weight * tokens_per_weight)
            )
        tokens_per_weight = (
            settings.budget * total_tokens - settings.max_copies * capped_tokens
        ) / uncapped_weight
        prev_n_capped = n_capped


def _with_multipliers(
    sources: DataFrame, size_histogram: DataFrame, settings: MixSettings
) -> DataFrame:
    """Solve the dual by Newton's method, falling back to bisection if a step leaves the bracket.

    `size_histogram` holds the total `tokens` per source and document size.
    """
    size = col("size")
    tokens = col("tokens")
    multiplier = col("multiplier")
    ratio = try_divide("target", "source_size")
    initial_guess = (
        when(col("target") <= 0, -inf)
        .when(ratio >= settings.max_copies, inf)
        .otherwise(F.log(ratio) / col("mean_sway"))
    )
    state = sources.withColumns(
        {
            "multiplier": initial_guess,
            "low": least(F.log(ratio), lit(0.0)),
            "high": greatest(F.log(ratio), lit(0.0)),
        }
    )
    rate = _sampling_rate(size, multiplier, settings)
    slope = when(rate < settings.max_copies, rate * F.pow(size, settings.tilt))
    gradient = col("expected") - col("target")
    is_balanced = F.abs(gradient) <= greatest(_TOLERANCE * col("target"), lit(0.5))
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton = multiplier - try_divide(gradient, col("curvature"))
    next_multiplier = when((low < newton) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    updates = {
        "multiplier": when(is_balanced, multiplier).otherwise(next_multiplier),
        "low": low,
        "high": high,
        "is_balanced": is_balanced,
    }
    state_cols = ["stratum", "source_size", "target", "multiplier", "low", "high"]
    for _ in range(_MAX_NEWTON_STEPS):
        prev_state = state
        derivatives = (
            lookup_join(size_histogram, state.select(state_cols), "stratum")
            .groupBy(state_cols)
            .agg(
                F.sum(tokens * rate).alias("expected"),
                F.sum(tokens * slope).alias("curvature"),
            )
        )
        state, metrics = spill_and_measure(
            derivatives.withColumns(updates), unbalanced=count_if(~col("is_balanced"))
        )
        delete_spilled_tables(prev_state)
        if not metrics["unbalanced"]:
            return state.select("stratum", "source_size", "target", "multiplier")
    raise ArithmeticError(
        f"{metrics['unbalanced']} sources did not reach their targets"
    )


def _with_cutoffs(
    sources: DataFrame, doc_sizes: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the priority `cutoff` for rounding up that brings each source closest to its target."""
    size = col("size")
    rate = _sampling_rate(size, col("multiplier"), settings)
    doc_priorities = lookup_join(doc_sizes, sources, "stratum").withColumn(
        "priority", _pareto_priority(rate, col("draw"))
    )
    shortfalls = doc_priorities.groupBy("stratum").agg(
        (F.max("target") - F.sum(floor(rate) * size)).alias("shortfall")
    )
    candidates = (
        doc_priorities.where(col("priority").isNotNull())
        .groupBy("stratum", "priority")
        .agg(F.sum(size).alias("size"))
    )
    cutoffs = (
        lookup_join(
            with_prefix_sums(candidates, ["priority"], ["stratum"], ahead=size),
            shortfalls,
            "stratum",
        )
        .where(col("ahead") + size / 2 <= col("shortfall"))
        .groupBy("stratum")
        .agg(F.max("priority").alias("cutoff"))
    )
    return sources.join(cutoffs, "stratum", "left")


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets the number of copies of each document in a corpus.

    Each source's token count deviates from its target by at most half its largest document. Results
    are deterministic regardless of partitioning. A null `source` is treated as a separate source.
    Sources without a positive weight and documents without tokens are excluded. Rows with the same
    `doc_id` and `text` are all counted and rounded together. Empty input produces an empty mix.
    """

    _docs: DataFrame
    _size: Column
    _sized: DataFrame
    _plan: DataFrame
    _settings: MixSettings

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
        size: Column | None = None,
    ) -> Mix:
        """Balance `docs` to `weights` (`source`, `weight`). `size` defaults to the word count."""
        size = zero_if_null(
            F.size(split_on_whitespace(col("text"))) if size is None else size
        ).cast("long")
        draw = cls._draw(settings).alias("draw")
        doc_sizes = spill(
            docs.select("doc_id", _source_join_key(), size.alias("size"), draw)
        )
        size_histogram = spill(
            doc_sizes.groupBy("stratum", "size").agg(F.sum("size").alias("tokens"))
        )
        weighted_tilt_sum = F.sum(col("tokens") * F.pow("size", settings.tilt))
        sources = size_histogram.groupBy("stratum").agg(
            F.sum("tokens").alias("source_size"),
            try_divide(weighted_tilt_sum, F.sum("tokens")).alias("mean_sway"),
        )
        weights = weights.groupBy(_source_join_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = sources.join(weights, "stratum", "left")
        weighted = spill(weighted.withColumn("weight", greatest("weight", lit(0.0))))
        balanced = _with_multipliers(
            _with_targets(weighted, settings), size_histogram, settings
        )
        plan = spill(_with_cutoffs(balanced, doc_sizes, settings))
        delete_spilled_tables(size_histogram, weighted)
        return cls(docs, size, doc_sizes, plan, settings)

    def decisions(self) -> DataFrame:
        """Return each row's `size`, `rate`, `copies`, sampled tokens (`taken`) and source totals."""
        size = col("size")
        rate = _sampling_rate(size, col("multiplier"), self._settings)
        copies = self._copies(rate, col("draw"), col("cutoff"))
        return lookup_join(self._sized, self._plan, "stratum").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * size).alias("taken"),
            "stratum.source",
            rate.alias("rate"),
            copies.alias("copies"),
        )

    def rows(self) -> DataFrame:
        """Return the resampled corpus with one row per sampled copy, preserving all columns."""
        key_col, plan_col, copy_col = (
            unique_column_name(self._docs, name) for name in ("_key", "_plan", "_copy")
        )
        plans = self._plan.select("stratum", struct("multiplier", "cutoff")).toDF(
            key_col, plan_col
        )

        def count_copies(size: Column) -> Column:
            rate = _sampling_rate(size, col(plan_col)["multiplier"], self._settings)
            return self._copies(
                rate, self._draw(self._settings), col(plan_col)["cutoff"]
            )

        docs_with_plan = lookup_join(
            self._docs.withColumn(key_col, _source_join_key()), plans, key_col
        )
        repeats = array_repeat(lit(True), let(self._size, count_copies))
        return docs_with_plan.withColumn(copy_col, explode(repeats)).drop(
            key_col, plan_col, copy_col
        )

    @staticmethod
    def _draw(settings: MixSettings) -> Column:
        return deterministic_uniform(lit(settings.seed), "doc_id", "text")

    @staticmethod
    def _copies(rate: Column, draw: Column, cutoff: Column) -> Column:
        extra_copy = when(_pareto_priority(rate, draw) <= cutoff, 1).otherwise(0)
        return (floor(rate) + extra_copy).cast("int")
