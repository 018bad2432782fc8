"""Exploratory data analysis of the working file: schema, data quality and distributions.

These reports cover all rows, including invalid and duplicate ones, and compare strings exactly.
`source` is the working file itself or a directory that contains it as `service_export`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import LEAKAGE_COLUMNS, MISSING
from trackside.functions.hashes import row_hash
from trackside.functions.numbers import percent
from trackside.functions.timetable import decimal_hour
from trackside.operators import statistics
from trackside.operators.lottery import uniform_sample
from trackside.operators.quantiles import exact_medians
from trackside.operators.reports import build_fixed_report, top_n, top_n_per_group
from trackside.session import map_concurrently
from trackside.sources.csv_files import read_csv, write_csv
from trackside.sources.schemas import WORKING_FILE_SCHEMA
from trackside.sources.scratch import new_run_dir, temporary_path
from trackside.sources.tables import is_columnar, read_services_file
from trackside.sources.versioned import publish

MEASURES = ("duree_minutes", "distance_km", "emission_co2_kg")
CATEGORIES = ("type_train", "type_liaison_dep", "code_pays_dep", "code_pays_arr")
LINK_NAMES = ["nom_officiel_dep", "nom_officiel_arr"]

# Distances at which air travel starts to compete with rail, is competitive, and usually dominates.
FLIGHT_THRESHOLDS_KM = (300, 500, 800)

TAIL_PERCENTILES = (25, 50, 75, 90, 95, 99)
SCATTER_POINTS = 4_000

# Feature selection thresholds: exclude a variable if its null rate, cardinality or correlation
# with a preceding numeric column exceeds these limits.
MAX_PCT_MISSING = 75
MAX_CATEGORIES = 100
MAX_CORRELATION = 0.95


def working_file_preview(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Return the `n` rows with the lowest ids as a preview of the file."""
    services = read_services_file(spark, source)
    return top_n(services, n, [F.asc_nulls_last(name) for name in services.columns])


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    services = read_services_file(spark, source)
    report_rows = (
        {
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "n_rows": F.count("*"),
            "n_present": F.count(field.name),
        }
        for position, field in enumerate(services.schema, start=1)
    )
    return build_fixed_report(services, report_rows)


def null_rates(spark: SparkSession, source: str) -> DataFrame:
    """Rank columns by null count, omitting those whose null rate rounds to 0.0%."""
    n_missing = F.col("n_rows") - F.col("n_present")
    rates = (
        column_profile(spark, source)
        .filter(n_missing * 2000 > F.col("n_rows"))
        .select(
            "column_name",
            n_missing.alias("n_missing"),
            percent(n_missing, "n_rows").alias("pct_missing"),
        )
    )
    ranked = top_n(
        rates, len(WORKING_FILE_SCHEMA), [F.desc("n_missing"), "column_name"]
    )
    return ranked.select(*rates.columns, "rank")


def variable_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Assess each variable's suitability as a model feature, using statistics from a single scan.

    The decision is the first match among `leaks the target`, `too sparse`, `constant`, `too many
    categories`, `redundant` and `usable`. Departure time is evaluated as a decimal hour, and
    `n_values` is an approximate distinct count.
    """
    services = read_services_file(spark, source).drop("id_trajet")
    services = services.withColumn("heure_depart", decimal_hour("heure_depart"))
    numeric_columns = [name for name, dtype in services.dtypes if dtype == "double"]

    def build_row(name: str) -> dict:
        preceding = (
            numeric_columns[: numeric_columns.index(name)]
            if name in numeric_columns
            else []
        )
        candidates = [other for other in preceding if other not in LEAKAGE_COLUMNS]
        correlations = F.array(
            *(F.abs(statistics.correlation(name, other)) for other in candidates)
        )
        return {
            "variable": name,
            "is_numeric": name in numeric_columns,
            "pct_missing": percent(F.count_if(F.isnull(name)), F.count("*")),
            "n_values": F.approx_count_distinct(name),
            "top_correlation": F.array_max(correlations.cast("array<double>")),
        }

    decision = (
        F.when(F.col("variable").isin(*LEAKAGE_COLUMNS), "leaks the target")
        .when(F.col("pct_missing") > MAX_PCT_MISSING, "too sparse")
        .when(F.col("n_values") < 2, "constant")
        .when(
            ~F.col("is_numeric") & (F.col("n_values") > MAX_CATEGORIES),
            "too many categories",
        )
        .when(F.col("top_correlation") > MAX_CORRELATION, "redundant")
        .otherwise("usable")
    )
    return build_fixed_report(services, map(build_row, services.columns)).withColumn(
        "decision", decision
    )


def duplicate_service_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicated service ids, flagging those whose rows have conflicting values.

    Rows sharing an id are compared by hash to avoid shuffling the long name columns.
    """
    services = read_services_file(spark, source)
    return (
        services.groupBy("id_trajet", row_hash(services.columns))
        .count()
        .groupBy("id_trajet")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
        .select(
            "id_trajet",
            "n_rows",
            (F.col("n_rows") - 1).alias("n_extra"),
            "n_versions",
            (F.col("n_versions") > 1).alias("is_conflict"),
        )
    )


def negative_co2_examples(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Return the first `n` services with invalid negative emissions, for inspection."""
    negative_co2 = read_services_file(
        spark, source, where=F.col("emission_co2_kg") < 0
    ).select("id_trajet", "duree_minutes", "emission_co2_kg", "distance_km")
    sort_columns = ("id_trajet", "emission_co2_kg", "duree_minutes", "distance_km")
    return top_n(negative_co2, n, [F.asc_nulls_last(name) for name in sort_columns])


def describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Summarize duration, distance and emissions, including exact upper-tail percentiles."""
    services = read_services_file(spark, source)
    return statistics.describe(services, MEASURES, TAIL_PERCENTILES).drop("n_rows")


def numeric_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram per measure, plus a finer one of distance for plotting thresholds."""
    bin_specs = [*((name, 50) for name in MEASURES), ("distance_km", 60)]
    return statistics.histograms(read_services_file(spark, source), bin_specs)


def box_plot_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each measure."""
    return statistics.box_statistics(read_services_file(spark, source), MEASURES)


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations between measures, using rows where both are non-null."""
    return statistics.correlations(read_services_file(spark, source), MEASURES)


def top_category_values(spark: SparkSession, source: str, n: int = 8) -> DataFrame:
    """Return the `n` most frequent values per categorical column, treating null as a category."""
    counts = (
        read_services_file(spark, source)
        .unpivot([], list(CATEGORIES), "column_name", "value")
        .fillna({"value": MISSING})
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    ranked = top_n_per_group(counts, "column_name", n, [F.desc("n"), "value"])
    return ranked.select("column_name", "rank", "value", "n")


def top_country_pairs(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the top `n` country pairs by service count. The `pct` denominator includes nulls."""
    services = read_services_file(spark, source)
    with_pair = services.filter(F.isnotnull("paire_pays"))
    counts = with_pair.groupBy("paire_pays").agg(F.count("*").alias("n"))
    ranked = top_n(counts, n, [F.desc("n"), "paire_pays"])
    return ranked.withColumn("pct", percent("n", F.lit(services.count())))


def distance_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Count services at or above each flight distance threshold, with their share of all rows."""
    counts = {km: F.count_if(F.col("distance_km") >= km) for km in FLIGHT_THRESHOLDS_KM}
    report_rows = (
        {"threshold_km": km, "n": n, "pct": percent(n, F.count("*"))}
        for km, n in counts.items()
    )
    return build_fixed_report(read_services_file(spark, source), report_rows)


def scatter_sample(
    spark: SparkSession, source: str, size: int = SCATTER_POINTS
) -> DataFrame:
    """Return a deterministic uniform sample of services with a known distance, for scatter plots."""
    services = read_services_file(spark, source, where=F.isnotnull("distance_km"))
    return uniform_sample(
        services.select("id_trajet", "distance_km", "duree_minutes", "emission_co2_kg"),
        size,
    )


def od_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return the service count and median measures per origin and destination name."""
    services = read_services_file(spark, source).dropna(subset=LINK_NAMES)
    median_columns = dict(
        zip(("duree_med", "distance_med", "co2_med"), MEASURES, strict=True)
    )
    return exact_medians(services, LINK_NAMES, median_columns).withColumnRenamed(
        "n_rows", "nb_services"
    )


def headline_figures(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of the file's size, grain, data quality and geographic scope."""
    services = read_services_file(spark, source)
    n_rows = F.count("*")
    is_international = F.col("code_pays_dep") != F.col("code_pays_arr")
    metrics = {
        "n_rows": n_rows,
        "n_repeated_ids": n_rows - F.count_distinct("id_trajet"),
        "n_links": F.count_distinct(*LINK_NAMES),
        "n_negative_co2": F.count_if(F.col("emission_co2_kg") < 0),
        "n_nonpositive_duration": F.count_if(F.col("duree_minutes") <= 0),
        "n_zero_distance": F.count_if(F.col("distance_km") == 0),
        "median_distance_km": statistics.column_quantile(services, "distance_km", 0.5),
        "pct_no_distance": percent(F.count_if(F.isnull("distance_km")), n_rows),
        "pct_fr_fr": percent(F.count_if(F.col("paire_pays") == "FR-FR"), n_rows),
        "pct_international": percent(F.count_if(is_international), n_rows),
    }
    return build_fixed_report(services, [metrics])


STUDY_REPORTS = (
    headline_figures,
    od_rollup,
    describe_numeric,
    box_plot_stats,
    scatter_sample,
    numeric_histograms,
    correlation_matrix,
    column_profile,
    null_rates,
    duplicate_service_ids,
    negative_co2_examples,
    top_category_values,
    top_country_pairs,
    distance_thresholds,
    working_file_preview,
    variable_decisions,
)


def profile_service_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each profiling report to `output/<report name>`, and return the headline figures."""
    output = output or new_run_dir(spark, "profile")
    if not is_columnar(spark, source, "service_export"):
        # Convert to Parquet so the file is parsed once and each report benefits from column pruning.
        services, source = read_services_file(spark, source), temporary_path(spark)
        services.write.parquet(source)
    summary, *_ = map_concurrently(
        spark,
        lambda report: publish(report(spark, source), f"{output}/{report.__name__}"),
        STUDY_REPORTS,
    )
    return summary


def export_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the working file to a new plain CSV directory and read it back as the next stage would.

    All values are preserved, except that empty strings are read back as null.
    """
    output = output or new_run_dir(spark, "working-csv")
    write_csv(read_services_file(spark, source), output)
    return read_csv(spark, [output], WORKING_FILE_SCHEMA)
