"""Imputation, scaling and country encoding, fitted on a model's training data.

Spark ML's stages are unsuitable here: `Imputer` uses an approximate median and does not support
strings, and `StandardScaler` divides by the sample standard deviation. Registered models also store
the fitted values as plain JSON.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from trackside.errors import UnusableDataError
from trackside.functions.classes import index_of
from trackside.functions.literals import doubles, sql_double
from trackside.functions.numbers import finite_or_null
from trackside.operators.quantiles import exact_quantiles
from trackside.session import run_concurrently
from trackside.sources.schemas import require_columns, schema
from trackside.sources.scratch import checkpoint
from trackside.sources.versioned import publish_json, read_published_file

# The columns that `Preparation.apply` adds for each feature.
SCALED_COLUMNS = {name: f"{name}_s" for name in NUMERIC_FEATURES}
LEVEL_COLUMNS = {name: f"{name}_level" for name in CATEGORICAL_FEATURES}

# The number of input rows that each deduplicated row represents.
COUNT_COLUMN = "copies"

# Every level becomes a model input. A column with higher cardinality does not hold country codes.
MAX_LEVELS = 2_000

# Scaled values are clipped to this magnitude so that extreme inputs cannot make a score infinite.
_MAX_SCALED_VALUE = 1e150


@dataclass(frozen=True)
class Scaling:
    """Median imputation followed by standardisation, `(value - mean) / scale`."""

    median: float = 0.0
    mean: float = 0.0
    scale: float = 1.0

    def apply(self, name: str) -> Column:
        median, mean, scale, bound = map(
            sql_double, (*astuple(self), _MAX_SCALED_VALUE)
        )
        imputed = f"if(abs(double({name})) < double('inf'), {name}, {median})"
        return F.expr(
            f"least(greatest(({imputed} - {mean}) / {scale}, -{bound}), {bound})"
        )


@dataclass(frozen=True)
class Encoding:
    """Mode imputation followed by index encoding, with -1 for unknown categories."""

    levels: tuple[str, ...] = ()
    mode: str | None = None

    def apply(self, name: str) -> Column:
        return F.coalesce(
            index_of(F.coalesce(name, F.lit(self.mode)), self.levels), F.lit(-1)
        )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing that converts each of the six features to model input."""

    numeric: dict[str, Scaling]
    categorical: dict[str, Encoding]

    @classmethod
    def from_dict(cls, data: dict) -> "Preparation":
        """Build a preparation from the output of `dataclasses.asdict`."""
        encodings = {name: data["categorical"][name] for name in CATEGORICAL_FEATURES}
        return cls(
            {name: Scaling(**data["numeric"][name]) for name in NUMERIC_FEATURES},
            {
                name: Encoding(tuple(e["levels"]), e["mode"])
                for name, e in encodings.items()
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the preparation as JSON in the directory at `path`."""
        publish_json(spark, path, "preparation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        return cls.from_dict(json.loads(read_published_file(spark, path)))

    @property
    def encoded_names(self) -> list[str]:
        """Model input names in order: numeric features, then one indicator per known country."""
        indicators = [
            f"{name}_{level}"
            for name, encoding in self.categorical.items()
            for level in encoding.levels
        ]
        return [*self.numeric, *indicators]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the `SCALED_COLUMNS` and `LEVEL_COLUMNS`, which are never null."""
        require_columns(rows.columns, FEATURES)
        scaled = {
            SCALED_COLUMNS[name]: scaling.apply(name)
            for name, scaling in self.numeric.items()
        }
        levels = {
            LEVEL_COLUMNS[name]: encoding.apply(name)
            for name, encoding in self.categorical.items()
        }
        return rows.withColumns(scaled | levels)

    def one_hot(self, name: str) -> Column:
        """One-hot encode a feature of prepared rows. An unknown level encodes as all zeros."""
        indices = range(len(self.categorical[name].levels))
        indicators = ", ".join(
            f"int({LEVEL_COLUMNS[name]} = {index})" for index in indices
        )
        return F.expr(f"cast(array({indicators}) as array<int>)")

    def vector(
        self, numeric_columns: Sequence[str] = tuple(SCALED_COLUMNS.values())
    ) -> Column:
        """Assemble a sparse Spark ML vector from prepared rows, in `encoded_names` order."""
        indices = list(map(str, range(len(numeric_columns))))
        values = [f"double({column})" for column in numeric_columns]
        size = len(numeric_columns)
        for name, encoding in self.categorical.items():
            indices.append(
                f"if({LEVEL_COLUMNS[name]} < 0, null, {size} + {LEVEL_COLUMNS[name]})"
            )
            values.append(f"if({LEVEL_COLUMNS[name]} < 0, null, 1D)")
            size += len(encoding.levels)
        fields = (
            f"'type', 0, 'size', {size}, 'indices', array_compact(array({', '.join(indices)})),"
            f" 'values', array_compact(array({', '.join(values)}))"
        )
        # `from_json` is the only built-in function that can produce a sparse vector.
        vector_json = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
        return F.from_json(vector_json, schema(vector=VectorUDT()))["vector"]


def count_duplicates(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on the features and `extra_keys`, storing the row counts in `COUNT_COLUMN`.

    Timetables repeat the same durations and departure times, so a large table shrinks to a small
    fraction of its rows without losing anything needed for training. Partitions are sorted so
    that sums do not depend on the input order.
    """
    numeric_columns = (
        finite_or_null(F.col(name).cast("double")).alias(name)
        for name in NUMERIC_FEATURES
    )
    grouped = rows.groupBy(*extra_keys, *numeric_columns, *CATEGORICAL_FEATURES)
    return grouped.agg(F.count("*").alias(COUNT_COLUMN)).sortWithinPartitions(
        *extra_keys, *FEATURES
    )


def fit_preparation(rows: DataFrame) -> Preparation:
    """Fit the preparation on all rows."""
    counts_df = checkpoint(count_duplicates(rows))
    return fit_preparations(counts_df.withColumn("scope", F.lit(0)), 1)[0]


def fit_preparations(counts_df: DataFrame, n_scopes: int) -> list[Preparation]:
    """Fit one preparation per zero-based `scope`, in shared passes over the deduplicated rows."""
    scalings, encodings = run_concurrently(
        counts_df.sparkSession,
        lambda: _fit_scalings(counts_df, n_scopes),
        lambda: _fit_encodings(counts_df, n_scopes),
    )
    return [
        Preparation(
            {name: scalings.get((scope, name), Scaling()) for name in NUMERIC_FEATURES},
            {
                name: encodings.get((scope, name), Encoding())
                for name in CATEGORICAL_FEATURES
            },
        )
        for scope in range(n_scopes)
    ]


def _fit_scalings(
    counts_df: DataFrame, n_scopes: int
) -> dict[tuple[int, str], Scaling]:
    medians = defaultdict(float)
    for row in exact_quantiles(
        counts_df, ["scope"], NUMERIC_FEATURES, [0.5], COUNT_COLUMN
    ).collect():
        medians.update(
            {(row.scope, name): row[name][0] or 0.0 for name in NUMERIC_FEATURES}
        )

    def compute_moments(name: str) -> Column:
        """Compute the first two moments about the median. Imputed values contribute zero."""
        diff = (
            F.col(name)
            - doubles(medians[s, name] for s in range(n_scopes))[F.col("scope")]
        )
        sums = (
            F.coalesce(F.sum(term * F.col(COUNT_COLUMN)), F.lit(0.0))
            for term in (diff, diff * diff)
        )
        return F.array(*(total / F.sum(COUNT_COLUMN) for total in sums)).alias(name)

    scalings = {}
    for row in (
        counts_df.groupBy("scope")
        .agg(*map(compute_moments, NUMERIC_FEATURES))
        .collect()
    ):
        for name in NUMERIC_FEATURES:
            median, (first_moment, second_moment) = medians[row.scope, name], row[name]
            stddev = math.sqrt(max(0.0, second_moment - first_moment**2))
            scalings[row.scope, name] = Scaling(
                median, median + first_moment, stddev or 1.0
            )
    return scalings


def _fit_encodings(
    counts_df: DataFrame, n_scopes: int
) -> dict[tuple[int, str], Encoding]:
    max_rows = MAX_LEVELS * len(CATEGORICAL_FEATURES) * n_scopes
    level_rows = (
        counts_df.unpivot(
            ["scope", COUNT_COLUMN], list(CATEGORICAL_FEATURES), "feature", "level"
        )
        .dropna()
        .groupBy("scope", "feature", "level")
        .sum(COUNT_COLUMN)
        .orderBy("level")
        .take(max_rows + 1)
    )
    if len(level_rows) > max_rows:
        raise UnusableDataError(
            f"a country column has more than {MAX_LEVELS} different values"
        )
    counts = defaultdict(dict)
    for scope, name, level, count in level_rows:
        counts[scope, name][level] = count
    return {
        key: Encoding(tuple(level_counts), max(level_counts, key=level_counts.get))
        for key, level_counts in counts.items()
    }
