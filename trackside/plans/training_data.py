"""Validation, fold assignment, class weights and preprocessing for a labelled feature file.

`source` is the feature file itself or a directory that contains it as `training_set`. Rows are
identified by `row_id` if present, and otherwise by `id_trajet`.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import CLASSES, FEATURES, SPLIT, SPLITS, TARGET, TEST, TRAIN, VAL
from trackside.errors import UnusableDataError
from trackside.functions.numbers import percent
from trackside.learning.preparation import SCALED_COLUMNS, fit_preparation
from trackside.learning.samples import FOLD, balanced_weights
from trackside.learning.search import N_FOLDS
from trackside.operators.lottery import (
    materialize_with_content_sort_keys,
    with_sort_keys,
)
from trackside.operators.reports import build_fixed_report
from trackside.operators.splits import stratified_fold
from trackside.sources.literals import literal_table
from trackside.sources.schemas import TRAINING_INPUT_SCHEMA, require_columns
from trackside.sources.scratch import materialize, new_run_dir
from trackside.sources.tables import is_columnar, read_single_input

_TABLE = "training_set"
_ID_COLUMNS = ("row_id", "id_trajet")


class TrainingData:
    """Rows with a valid label and split, plus the sort keys used for fold assignment."""

    def __init__(
        self, rows: DataFrame, key: str | None = None, target: Column | None = None
    ):
        """If given, `key` names a unique column and `target` overrides the label.

        Keyed rows are read in place. Otherwise, duplicates are numbered and the rows materialized.
        """
        require_columns(rows.columns, TRAINING_INPUT_SCHEMA.names)
        self.identifiers = identifiers(rows)
        rows = _filter_labelled(rows, *SPLITS).select(
            *self.identifiers, *FEATURES, TARGET, SPLIT
        )
        if target is not None:
            rows = rows.withColumn(TARGET, target)
        if key:
            self._rows = with_sort_keys(rows, FOLD, key)
        else:
            self._rows = materialize_with_content_sort_keys(rows, FOLD)
        self._sizes = _class_sizes(self._rows)

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, target: Column | None = None
    ) -> "TrainingData":
        df = read_feature_rows(spark, source)
        if "row_id" not in df.columns:
            return cls(df, target=target)
        materialized_df = df if is_columnar(spark, source, _TABLE) else materialize(df)
        return cls(materialized_df, "row_id", target)

    def rows(self, *splits: str) -> DataFrame:
        return self._rows.filter(F.col(SPLIT).isin(*splits))

    def size(self, *splits: str) -> int:
        return sum(self._sizes[split].total() for split in splits)

    def require_trainable(
        self, held_out: Sequence[str] = (VAL, TEST)
    ) -> "TrainingData":
        """Raise if a required split is empty or has a class missing from the training split."""
        empty_splits = [split for split in (TRAIN, *held_out) if self.size(split) == 0]
        if empty_splits:
            raise UnusableDataError(f"empty splits: {', '.join(empty_splits)}")
        unseen = _unseen_classes(self._sizes, held_out)
        if unseen:
            raise UnusableDataError(
                f"classes unseen in {TRAIN}: {', '.join(sorted(unseen))}"
            )
        return self


def read_feature_rows(
    spark: SparkSession, source: str, *, labelled: bool = True
) -> DataFrame:
    """Read a feature file. The target and split columns are required only if `labelled` is true."""
    optional_columns = _ID_COLUMNS if labelled else (*_ID_COLUMNS, TARGET, SPLIT)
    return read_single_input(spark, source, _TABLE, optional_columns)


def identifiers(rows: DataFrame) -> list[str]:
    """Return a list with the ID column that links results to input rows, or an empty list."""
    return [name for name in _ID_COLUMNS if name in rows.columns][:1]


def _filter_labelled(rows: DataFrame, *splits: str) -> DataFrame:
    return rows.filter(F.col(SPLIT).isin(*splits) & F.col(TARGET).isin(*CLASSES))


def _class_sizes(rows: DataFrame) -> dict[str | None, Counter]:
    """Count rows by split and class, grouping null or unknown splits under None."""
    known_split = F.when(F.col(SPLIT).isin(*SPLITS), F.col(SPLIT))
    class_counts = {split: Counter() for split in (*SPLITS, None)}
    for split, label, count in rows.groupBy(known_split, TARGET).count().collect():
        class_counts[split][label] = count
    return class_counts


def _unseen_classes(
    class_counts: Mapping[str | None, Counter], held_out: Sequence[str]
) -> Counter:
    counts = sum((class_counts[split] for split in held_out), Counter())
    return Counter(
        {label: n for label, n in counts.items() if label not in class_counts[TRAIN]}
    )


def validate_feature_file(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of a feature file's row counts and its validity for training."""
    known_class = F.when(F.col(TARGET).isin(*CLASSES), F.col(TARGET))
    class_counts = _class_sizes(
        read_feature_rows(spark, source).withColumn(TARGET, known_class)
    )
    labelled_counts = {
        s: Counter({c: n for c, n in class_counts[s].items() if c is not None})
        for s in SPLITS
    }
    summary = {
        "n_rows": sum(by_class.total() for by_class in class_counts.values()),
        "n_outside": class_counts[None].total(),
        "n_no_class": sum(class_counts[split][None] for split in SPLITS),
        **{f"n_{split}": labelled_counts[split].total() for split in SPLITS},
        "n_unseen_class": _unseen_classes(labelled_counts, (VAL, TEST)).total(),
        "smallest_train_class": min(labelled_counts[TRAIN].values(), default=0),
    }
    is_valid = all(labelled_counts.values()) and summary["n_unseen_class"] == 0
    columns = [*(f"{name} bigint" for name in summary), "is_valid boolean"]
    return literal_table(spark, [(*summary.values(), is_valid)], ", ".join(columns))


def split_class_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate the input's splits by class and flag whether each split has every class."""

    def build_report_row(split: str) -> dict:
        in_split = F.col(SPLIT) == split
        counts = {
            label: F.count_if(in_split & (F.col(TARGET) == label)) for label in CLASSES
        }
        return {
            SPLIT: split,
            **counts,
            "n_rows": F.count_if(in_split),
            "pct": percent(F.count_if(in_split), F.count("*")),
            "all_classes": F.least(*counts.values()) > 0,
        }

    return build_fixed_report(
        _filter_labelled(read_feature_rows(spark, source), *SPLITS),
        map(build_report_row, SPLITS),
    )


def stratified_folds(
    spark: SparkSession, source: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return each training row's fold, using the same assignment as hyperparameter searches."""
    data = TrainingData.read(spark, source)
    train_df = data.rows(TRAIN)
    fold = stratified_fold(train_df, TARGET, n_folds)
    return train_df.select(*data.identifiers, TARGET, fold.alias(FOLD))


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return class indices and balanced weights for the search (train) and refit (train_val)."""
    class_counts = _class_sizes(
        _filter_labelled(read_feature_rows(spark, source), TRAIN, VAL)
    )
    class_indices = {
        label: index for index, label in enumerate(sorted(class_counts[TRAIN]))
    }
    counts_by_scope = {
        "train": class_counts[TRAIN],
        "train_val": class_counts[TRAIN] + class_counts[VAL],
    }
    report_rows = [
        (scope, label, class_indices.get(label), counts[label], weight)
        for scope, counts in counts_by_scope.items()
        for label, weight in balanced_weights(counts).items()
    ]
    return literal_table(
        spark,
        report_rows,
        f"scope string, {TARGET} string, class_index int, n bigint, weight double",
    )


def fit_preprocessor(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the preprocessor on the training split, save it, and list the encoded features."""
    preprocessor = fit_preparation(
        _filter_labelled(read_feature_rows(spark, source), TRAIN)
    )
    preprocessor.save(spark, output or new_run_dir(spark, "preparation"))
    numeric_stats = [
        (s.median, s.mean, s.scale, False) for s in preprocessor.numeric.values()
    ]
    categorical_stats = [
        (None, None, None, level == encoding.mode)
        for encoding in preprocessor.categorical.values()
        for level in encoding.levels
    ]
    features = zip(
        preprocessor.encoded_names, numeric_stats + categorical_stats, strict=True
    )
    return literal_table(
        spark,
        [(position, name, *stats) for position, (name, stats) in enumerate(features)],
        "position int, feature string, median double, mean double, scale double, is_mode boolean",
    )


def encode_feature_rows(spark: SparkSession, source: str) -> DataFrame:
    """Encode all rows as model input, using a preprocessor fitted only on the training split."""
    df = read_feature_rows(spark, source)
    preprocessor = fit_preparation(_filter_labelled(df, TRAIN))
    return preprocessor.apply(df).select(
        *identifiers(df),
        *SCALED_COLUMNS.values(),
        preprocessor.one_hot("code_pays_dep").alias("dep_onehot"),
        preprocessor.one_hot("code_pays_arr").alias("arr_onehot"),
    )
