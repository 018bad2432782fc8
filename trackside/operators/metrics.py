"""Per-group classification metrics for scored rows.

Scored rows have a true class and a probability for every class, all non-null. The predicted class
is the one with the highest probability.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.domain import CLASSES, PROBABILITIES, TARGET
from trackside.functions.classes import most_likely_class
from trackside.functions.numbers import magnitude_bucket
from trackside.operators.quantiles import BUCKET_RESOLUTIONS
from trackside.operators.reports import build_fixed_report, to_struct_array
from trackside.operators.score_runs import (
    SCORE_RANGE,
    build_score_runs,
    count_concordant_pairs,
)

# One-vs-rest counts per class: positives, negatives, predicted positives and true positives.
_COUNT_CONDITIONS = {
    "support": f"{TARGET} = label",
    "others": f"{TARGET} != label",
    "predicted": "prediction = label",
    "correct": f"prediction = label and {TARGET} = label",
}

# Ranges with more scores than this are not ranked in memory.
_MOST_SCORES_PER_RANGE = 200_000


def confusion_counts(
    scored: DataFrame, keys: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Count the rows for every (`actual`, `predicted`) class pair, including zero counts.

    `copies` optionally names a column of frequency weights.
    """

    def build_cell(actual: str, predicted: str) -> dict:
        condition = f"{TARGET} = '{actual}' and prediction = '{predicted}'"
        n = F.expr(f"coalesce(sum({copies or 1}) filter (where {condition}), 0)")
        return {"actual": actual, "predicted": predicted, "n": n}

    cells = (build_cell(*pair) for pair in product(CLASSES, CLASSES))
    return build_fixed_report(_with_prediction(scored), cells, keys)


def accuracy_and_f1(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `accuracy`, and `f1_macro` over the classes seen in labels or predictions."""
    return _count_by_class(scored, keys).groupBy(*keys).agg(*_summary_metrics())


def compute_overall_metrics(
    scored: DataFrame, keys: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Compute the `accuracy_and_f1` metrics and `roc_auc_ovr_weighted` in a single pass.

    `copies` optionally names a column of frequency weights.
    """
    metrics = [*_summary_metrics(), _weighted_auc().alias("roc_auc_ovr_weighted")]
    return _compute_class_auc(scored, keys, copies).groupBy(*keys).agg(*metrics)


def class_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages.

    Division by zero returns 0, and the macro average includes absent classes.
    """
    ratios = {
        "precision": F.try_divide("correct", "predicted"),
        "recall": F.try_divide("correct", "support"),
        "f1": _f1(),
    }
    class_metrics = _count_by_class(scored, keys).withColumns(
        {name: F.coalesce(ratio, F.lit(0.0)) for name, ratio in ratios.items()}
    )
    support = F.sum("support")
    macro_avg = {name: F.avg(name) for name in ratios}
    weighted_avg = {
        name: F.sum(F.col(name) * F.col("support")) / support for name in ratios
    }
    averages = [
        {"label": "macro avg", **macro_avg, "support": support},
        {"label": "weighted avg", **weighted_avg, "support": support},
    ]
    return _with_summary_rows(class_metrics, keys, averages)


def roc_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class, plus the support-weighted mean.

    Tied probabilities count as half. AUC is null for a class with no positives or no negatives.
    """
    weighted_avg = {
        "label": "weighted",
        "support": F.sum("support"),
        "auc": _weighted_auc(),
    }
    return _with_summary_rows(_compute_class_auc(scored, keys), keys, [weighted_avg])


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", most_likely_class(PROBABILITIES, CLASSES))


def _explode_one_vs_rest(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into one row per class, with that class's score and 0/1 count indicators."""
    class_scores = to_struct_array(
        {"label": name, "score": F.col(column)}
        for name, column in zip(CLASSES, PROBABILITIES, strict=True)
    )
    indicators = (
        f"if({cond}, 1, 0) as {name}" for name, cond in _COUNT_CONDITIONS.items()
    )
    exploded = _with_prediction(scored).select(
        *keys, TARGET, "prediction", F.inline(class_scores)
    )
    return exploded.selectExpr(*keys, "label", "score", *indicators)


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_CONDITIONS]


def _count_by_class(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _explode_one_vs_rest(scored, keys)
        .groupBy(*keys, "label")
        .agg(*_count_aggregates())
    )


def _compute_class_auc(
    scored: DataFrame, keys: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the counts and `auc` for each class.

    AUC is the fraction of (positive, negative) pairs where the positive scores higher.
    Pre-aggregated rows have few equal scores left to combine, so they are shuffled as packed runs
    rather than individually.
    """
    group = [*keys, "label"]
    if copies:
        class_counts = _count_concordant_from_runs(
            build_score_runs(scored, keys, copies), group
        )
    else:
        class_counts = _count_concordant_from_scores(
            _explode_one_vs_rest(scored, keys), group
        )
    n_pairs = F.col("support").cast("double") * F.col("others")
    return class_counts.withColumn("auc", F.try_divide("wins", n_pairs))


def _count_concordant_from_scores(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each group's counts and concordant pairs (`wins`) from individual scores.

    Pairs are counted hierarchically: among tied scores, between the scores of a fine bucket,
    between the fine buckets of a coarse one, and finally between coarse buckets. No task sorts
    more than one bucket.
    """
    buckets = {f"_range_{r}": magnitude_bucket("score", r) for r in BUCKET_RESOLUTIONS}
    levels = [*buckets, "score"]
    counts = (
        scores.groupBy(*group, "score")
        .agg(*_count_aggregates())
        .withColumns({**buckets, "wins": F.col("support") * 0.5 * F.col("others")})
    )
    while levels:
        level = levels.pop()
        counts = _merge_partial_counts(counts, [*group, *levels], level)
    return counts


def _count_concordant_from_runs(runs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each group's counts and `wins`, exploding the runs of oversized ranges into rows."""
    range_keys = [*group, SCORE_RANGE]
    n_scores = F.sum(F.size("scores")).over(Window.partitionBy(*range_keys))
    runs = runs.withColumn("is_crowded", n_scores > _MOST_SCORES_PER_RANGE)
    count_exprs = {name: f"tallies[{i}]" for i, name in enumerate(_COUNT_CONDITIONS)}
    totals = (F.expr(f"sum({expr}) as {name}") for name, expr in count_exprs.items())
    small_ranges = (
        runs.filter("not is_crowded")
        .groupBy(*range_keys)
        .agg(*totals, F.collect_list(F.struct("scores", "signed")).alias("runs"))
        .withColumn(
            "wins",
            count_concordant_pairs(F.flatten("runs.scores"), F.flatten("runs.signed")),
        )
        .drop("runs")
    )
    large_ranges = (
        runs.filter("is_crowded")
        .selectExpr(
            *range_keys,
            "tallies",
            "posexplode(arrays_zip(scores, signed)) as (place, one)",
        )
        .selectExpr(
            *range_keys,
            "one.scores as score",
            "greatest(one.signed, 0) as support",
            "greatest(-one.signed, 0) as others",
            *(
                f"if(place = 0, {count_exprs[name]}, 0) as {name}"
                for name in ("predicted", "correct")
            ),
        )
    )
    return _merge_partial_counts(
        small_ranges.unionByName(
            _count_concordant_from_scores(large_ranges, range_keys)
        ),
        group,
        SCORE_RANGE,
    )


def _merge_partial_counts(
    partials: DataFrame, group: Sequence[str], order_by: str
) -> DataFrame:
    """Sum partial counts per group, pairing each bucket's positives with all lower negatives."""
    window = Window.partitionBy(*group).orderBy(order_by)
    negatives_below = (F.sum("others").over(window) - F.col("others")).cast("double")
    return (
        partials.withColumn("wins", F.col("wins") + F.col("support") * negatives_below)
        .groupBy(*group)
        .agg(*_count_aggregates(), F.sum("wins").alias("wins"))
    )


def _f1() -> Column:
    return F.try_divide(2 * F.col("correct"), F.col("support") + F.col("predicted"))


def _summary_metrics() -> list[Column]:
    # Sum in a fixed order so that floating-point ties between model settings are reproducible.
    scores = F.array_sort(F.collect_list(_f1()))
    f1_macro = F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x), F.size(scores)
    )
    return [
        F.coalesce(F.sum("support"), F.lit(0)).alias("n"),
        F.try_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
        f1_macro.alias("f1_macro"),
    ]


def _weighted_auc() -> Column:
    support = F.when(F.isnotnull("auc"), F.col("support"))
    return F.try_divide(F.sum(F.col("auc") * support), F.sum(support))


def _with_summary_rows(
    metrics: DataFrame, keys: Sequence[str], summaries: list[dict]
) -> DataFrame:
    """Append summary rows that aggregate each group's per-class rows."""
    class_rows = F.array_sort(F.collect_list(F.struct(*summaries[0])))
    groups = metrics.groupBy(*keys).agg(
        F.concat(class_rows, to_struct_array(summaries)).alias("_lines")
    )
    return groups.select(*keys, F.inline("_lines"))
