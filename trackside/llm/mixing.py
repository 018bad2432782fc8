"""Temperature mixing of sources, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 keeps the natural
mix and 0 makes all sources equal. The exponent is found by bisection. Each source then spends its
part of the token budget on blocks of its documents, which every epoch visits in a new permutation.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column
from trackside.llm.corpus import nest_columns, doc_id, text, unnest_columns
from trackside.llm.groups import window_prefix_sum, with_group_totals, with_prefix_sum
from trackside.llm.words import WORD_PATTERN
from trackside.sources.scratch import checkpoint

BLOCK_ROWS = 256

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Temperature:
    """The weights of an `exponent`, for sources given as pairs (tokens, sources of that size).

    Distinct sizes that sum to T tokens number less than the root of 2T, however many sources there
    are.
    """

    sizes: Sequence[tuple[int, int]]
    exponent: float

    @property
    def normaliser(self) -> float:
        return math.fsum(n * tokens**self.exponent for tokens, n in self.sizes) or 1.0

    @property
    def relative_entropy(self) -> float:
        """The entropy of the weights, as a share of that of equal weights."""
        n_sources = sum(n for _, n in self.sizes)
        normaliser = self.normaliser
        if n_sources < 2:
            return 1.0
        weights = ((tokens**self.exponent / normaliser, n) for tokens, n in self.sizes)
        return -math.fsum(n * w * math.log(w) for w, n in weights) / math.log(n_sources)

    def most_epochs(self, budget: int) -> float:
        """How often the smallest source is gone through, which no other source exceeds."""
        smallest = min((tokens for tokens, _ in self.sizes), default=1)
        return budget * smallest**self.exponent / self.normaliser / smallest


def choose_temperature(
    sizes: Sequence[tuple[int, int]],
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> Temperature:
    """Flatten the mix until it has the target entropy, or a source reaches its repetition limit."""
    if sizes and budget > max_epochs * sum(tokens * n for tokens, n in sizes):
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of the corpus"
        )
    flat_enough = _bisect_exponent(
        1, lambda x: Temperature(sizes, x).relative_entropy >= target_entropy
    )
    allowed = _bisect_exponent(
        0, lambda x: Temperature(sizes, x).most_epochs(budget) <= max_epochs
    )
    return Temperature(sizes, max(flat_enough, allowed))


def word_count() -> Column:
    """The number of words in the row's `text`."""
    return F.regexp_count(text(), F.lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame,
    *,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: ColumnOrName | None = None,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Draw about `budget` tokens from the `source`s of the documents, by default all there are.

    `target_entropy` is relative: 1 asks for equal weights. It yields to `max_epochs`. `tokens`
    counts a row's tokens, by default its words. Returns the drawn rows with all their columns,
    once for each time they are drawn, and with `n_tokens`, the source's `weight`, the `epoch` from
    0, and a `position` between 0 and 1. Sorted by position, every stretch has the same mix.

    Documents are never cut, so a source meets its quota within half a document, and it repeats none
    before it has used all. Null is a source like any other, and repeated rows are documents of
    their own, as are rows with a null or shared id. Null or negative tokens count as 0. Rows
    without tokens are drawn with their block, and a source that has no others gets no weight.
    `docs` is read twice and must not change.
    """
    counted = word_count() if tokens is None else as_column(tokens)
    n_blocks = max(1, math.ceil(docs.count() / block_rows))
    rows = nest_columns(
        docs,
        F.struct("source").alias("origin"),
        F.greatest(counted.cast("long"), F.lit(0)).alias("n_tokens"),
        doc_id(),
    )
    # The size parts the rows of one id, however many. Rows that still tie spend the budget alike.
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "n_tokens", F.lit(seed)))
    # A join key that might be null gets a filter, which would count all tokens once more.
    rows = rows.withColumn(
        "block", F.coalesce(F.pmod("draw", F.lit(n_blocks)), F.lit(0))
    )
    blocks = checkpoint(
        rows.groupBy("origin", "block").agg(F.sum("n_tokens").alias("size"))
    )

    totals = (
        blocks.groupBy("origin").agg(F.sum("size").alias("total")).filter("total > 0")
    )
    sizes = sorted(map(tuple, totals.groupBy("total").count().collect()))
    budget = sum(total * n for total, n in sizes) if budget is None else budget
    temperature = choose_temperature(sizes, budget, target_entropy, max_epochs)

    in_block = window_prefix_sum(
        "n_tokens", ["origin", "block", "epoch"], [F.xxhash64("draw", "epoch")]
    )
    drawn = (
        rows.join(
            _schedule_block_reads(blocks, temperature, budget, seed),
            ["origin", "block"],
        )
        .withColumn("middle", F.col("start") + in_block + F.col("n_tokens") / 2)
        .filter("middle <= quota")
        .withColumn("position", F.col("middle") / F.col("quota"))
    )
    return unnest_columns(drawn, "n_tokens", "weight", "epoch", "position")


def resample_sources(docs: DataFrame, **settings) -> DataFrame:
    """The rows that `mix_sources` draws by their words, unchanged and without added columns."""
    rows = nest_columns(docs, doc_id(), F.col("source"), word_count().alias("words"))
    return unnest_columns(mix_sources(rows, tokens="words", **settings))


def _schedule_block_reads(
    blocks: DataFrame, temperature: Temperature, budget: int, seed: int
) -> DataFrame:
    """Each visit of a block that the quota pays for, and the source's tokens before its `start`."""
    weight = F.pow("total", F.lit(temperature.exponent)) / temperature.normaliser
    epochs = (
        with_group_totals(blocks, "origin", F.xxhash64("block"), total=(F.sum, "size"))
        .withColumns({"weight": weight, "quota": F.round(weight * budget).cast("long")})
        .filter("total > 0 and quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, cast((quota - 1) div total as int))) as epoch"
        )
        .withColumn("tour", F.struct("origin", "epoch"))
    )
    permutation = F.xxhash64("tour", "block", F.lit(seed))
    return (
        with_prefix_sum(
            checkpoint(epochs), "start", F.col("size"), "tour", permutation, "block"
        )
        .withColumn("start", F.col("epoch") * F.col("total") + F.col("start"))
        .filter("start <= quota")
        .select("origin", "block", "epoch", "start", "quota", "weight")
    )


def _bisect_exponent(end: int, holds: Callable[[float], bool]) -> float:
    """The exponent nearest to one `end` of 0 to 1 for which a monotone condition holds."""
    failing, holding = float(end), 1.0 - end
    if holds(failing):
        return failing
    for _ in range(_BISECTION_STEPS):
        middle = (failing + holding) / 2
        failing, holding = (failing, middle) if holds(middle) else (middle, holding)
    return holding
