"""Mix data sources by temperature sampling, using only built-in DataFrame functions.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent: 1 keeps the natural
distribution and 0 makes it uniform. The exponent is found by bisection. Each source's documents are then
hashed into blocks, and its share of the token budget is filled by iterating over those blocks in a new
permutation each epoch.

Texts are read twice, and shuffled only if the one-row-per-source plan is too large to broadcast. Neither
the sources nor the blocks of a source are ever collected into a single task or onto the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gridloom.llm.texts import pack_columns, unpack_columns
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import with_preceding_total

# One pass over the sources evaluates every midpoint that this many bisection steps could need.
_BISECTIONS_PER_PASS = 6
_PASSES = 4

# Running totals over a source's blocks are computed in 4,096 range buckets of the permutation key.
_BUCKET_SHIFT = 52

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """Constraints and token budget for a data mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. The
    mix stays as close to the natural distribution as that allows. ``max_epochs`` caps the number of passes
    over any source, and takes precedence if the two conflict. ``budget_tokens`` is the size of the mix and
    defaults to the corpus size.
    """

    entropy: float = 1.0
    max_epochs: float = math.inf
    budget_tokens: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(f"impossible target: {self}")


def mix_sources(
    docs: DataFrame,
    target: MixTarget,
    source_col: str = "source",
    token_count: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the target mix, returning each document zero or more times.

    ``token_count`` defaults to the number of whitespace-separated words in ``text``. Each source meets its
    budget to within half a document. Adds ``n_tokens``, the zero-based ``epoch``, ``block``, the source's
    ``weight``, ``exponent`` and ``position``. Sorting by ``position`` interleaves whole blocks so that the
    target mix holds throughout the stream. The result depends on ``doc_id`` and ``seed``, not on partitioning.

    Null sources are treated as a single source. A null or empty text has no tokens and is sampled with its
    block. A source with no tokens has no weight and is dropped, so empty input gives an empty mix. Rows from
    the same source that share a ``doc_id``, including null, are sampled together. Existing columns with the
    output names are overwritten, and all other columns pass through.
    """
    n_tokens = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    packed_docs = pack_columns(
        docs,
        source=F.xxhash64(F.col(source_col).isNull(), source_col),
        doc=F.xxhash64(F.lit(seed), "doc_id"),
        tokens=F.greatest(n_tokens.cast("long"), F.lit(0)),
    )
    doc_sizes = materialize(
        packed_docs.groupBy("source", "doc").agg(F.sum("tokens").alias("tokens")),
        "token-counts",
    )
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")),
        "source-tokens",
    )
    weights = compute_source_weights(source_totals, target).withColumns(
        {
            "blocks": F.ceil(F.col("tokens") / block_tokens),
            "full_epochs": F.floor(F.col("epochs") + _ROUNDING_TOLERANCE),
        }
    )
    weights = materialize(weights, "source-weights")
    plan = materialize(
        weights.drop("tokens").join(
            _find_partial_epoch_cutoffs(doc_sizes, weights, seed), "source", "left"
        ),
        "mix-plan",
    )

    docs_with_blocks = lookup_join(packed_docs, plan, ["source"]).withColumn(
        "block", F.pmod("doc", "blocks")
    )
    sort_key = F.struct(
        _permutation_key(F.col("full_epochs"), seed).alias("turn"), "doc"
    )
    n_copies = F.col("full_epochs") + F.when(
        sort_key <= F.col("last_draw"), 1
    ).otherwise(0)
    sampled = docs_with_blocks.withColumn(
        "epoch",
        F.explode(
            F.when(n_copies > 0, F.sequence(F.lit(0).cast("long"), n_copies - 1))
        ),
    )
    fractional_epoch = (
        F.col("epoch") + _permutation_key(F.col("epoch"), seed) / 2.0**64 + 0.5
    )
    metadata_cols = {
        name: F.col(name) for name in ("epoch", "block", "weight", "exponent")
    }
    return unpack_columns(
        sampled,
        n_tokens=F.col("tokens"),
        **metadata_cols,
        position=fractional_epoch / F.col("epochs"),
    )


def compute_source_weights(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``epochs`` to a DataFrame of total ``tokens`` per source.

    Raises ValueError if even the natural distribution needs more than ``max_epochs`` to fill the budget.
    """
    sources = source_totals.filter(F.col("tokens") > 0)
    n_sources, corpus_tokens = sources.agg(F.count("*"), F.sum("tokens")).first()
    if not n_sources:
        return sources.withColumns(
            dict.fromkeys(("exponent", "weight", "epochs"), F.lit(1.0))
        )
    budget = corpus_tokens if target.budget_tokens is None else target.budget_tokens
    if budget > target.max_epochs * corpus_tokens:
        raise ValueError(
            f"{corpus_tokens} tokens cannot fill {budget} within {target.max_epochs} epochs"
        )

    def meets_entropy_target(stats: Row) -> bool:
        return (
            stats.entropy >= target.entropy * math.log(n_sources) - _ROUNDING_TOLERANCE
        )

    def is_within_epoch_limit(stats: Row) -> bool:
        return (
            stats.epochs_per_token * budget <= target.max_epochs + _ROUNDING_TOLERANCE
        )

    exponent = (
        _bisect(sources, meets_entropy_target, holds=0.0, wanted=1.0)
        if target.entropy < 1
        else 0.0
    )
    if target.max_epochs < math.inf:
        exponent = _bisect(sources, is_within_epoch_limit, holds=1.0, wanted=exponent)
    weight = (
        F.pow("tokens", exponent) / _evaluate_exponents(sources, [exponent])[0].norm
    )
    epochs = weight * budget / F.col("tokens")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "epochs": epochs}
    )


def _bisect(
    sources: DataFrame, predicate: Callable[[Row], bool], holds: float, wanted: float
) -> float:
    """Find the exponent closest to ``wanted`` that satisfies the monotonic ``predicate``.

    ``holds`` is an exponent already known to satisfy it.
    """
    steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        exponents = [
            holds + (wanted - holds) * step / steps for step in range(steps + 1)
        ]
        stats = _evaluate_exponents(sources, exponents)
        if predicate(stats[steps]):
            return wanted
        low, high = 0, steps
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if predicate(stats[mid]) else (low, mid)
        holds, wanted = exponents[low], exponents[high]
    return holds


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the sum of raw weights, the entropy and the maximum epochs per budget token for each exponent."""
    exploded = sources.select(
        "tokens", F.posexplode(F.lit(exponents)).alias("step", "exponent")
    )
    raw_weight = F.pow("tokens", "exponent")
    stats = exploded.groupBy("step").agg(
        F.sum(raw_weight).alias("norm"),
        (
            F.log(F.sum(raw_weight))
            - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
        ).alias("entropy"),
        (F.max(raw_weight / F.col("tokens")) / F.sum(raw_weight)).alias(
            "epochs_per_token"
        ),
    )
    return sorted(stats.collect())


def _permutation_key(epoch: Column, seed: int) -> Column:
    """Return the sort key that permutes a source's blocks for the given epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch, "block")


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Find the block permutation key and the document at which each source's final, partial epoch ends."""
    remaining_tokens = (F.col("epochs") - F.col("full_epochs")) * F.col("tokens")
    budgets = weights.select(
        "source", "blocks", "full_epochs", remaining_tokens.alias("left")
    ).filter(F.col("left") >= 0.5)
    docs_with_blocks = lookup_join(doc_sizes, budgets, ["source"]).withColumn(
        "block", F.pmod("doc", "blocks")
    )
    docs_with_blocks = docs_with_blocks.withColumn(
        "turn", _permutation_key(F.col("full_epochs"), seed)
    )

    blocks = docs_with_blocks.groupBy("source", "turn").agg(
        F.sum("tokens").alias("tokens"), F.max("left").alias("left")
    )
    bucket = F.shiftright("turn", _BUCKET_SHIFT)
    blocks = with_preceding_total(
        blocks, ["source"], ["turn"], bucket, spent=F.col("tokens")
    )
    blocks = blocks.withColumn("left", F.col("left") - F.col("spent"))
    cutoff_blocks = blocks.filter(
        (F.col("left") > 0) & (F.col("left") <= F.col("tokens"))
    )
    cutoff_blocks = materialize(
        cutoff_blocks.select("source", "turn", "left"), "last-blocks"
    )

    cutoff_block_docs = lookup_join(
        docs_with_blocks.drop("left"), cutoff_blocks, ["source", "turn"]
    )
    doc_midpoint = (
        F.sum("tokens").over(Window.partitionBy("source", "turn").orderBy("doc"))
        - F.col("tokens") / 2
    )
    # If no document fits, the cutoff is null. Nulls sort first, so the epoch ends before the block's first document.
    within_budget = cutoff_block_docs.withColumn(
        "doc", F.when(doc_midpoint <= F.col("left"), F.col("doc"))
    )
    cutoffs = within_budget.groupBy("source", "turn").agg(F.max("doc").alias("doc"))
    return cutoffs.select("source", F.struct("turn", "doc").alias("last_draw"))
