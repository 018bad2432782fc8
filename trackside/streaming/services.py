"""Streaming jobs for service features, service upserts and feed quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from trackside.functions.geography import great_circle_km
from trackside.operators.corrections import (
    get_accepted_messages,
    get_effective_changes,
    get_pending_messages,
)
from trackside.operators.lookup import join_dimensions
from trackside.operators.redeliveries import deduplicate_by_key
from trackside.plans.services import (
    COORDINATES,
    is_valid,
    build_service_features,
    station_dimensions,
    filter_valid_services,
    with_numeric_duration,
)
from trackside.sources.schemas import (
    BIGINT,
    FEED_SCHEMA,
    SERVICE_FEATURES_SCHEMA,
    SERVICES_SCHEMA,
    schema,
)
from trackside.sources.scratch import materialize, new_run_dir
from trackside.sources.tables import read_table
from trackside.sources.versioned import VersionedTable
from trackside.streaming.job import StreamJob, has_batch

# A message is late if its import ran more than this long after the service was updated.
LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

_DAILY_COUNT_COLUMNS = ("n_messages", "n_valid", "n_located", "n_late")


class FeatureStream(StreamJob):
    """Appends the features and distance band of each valid incoming service."""

    input_table = "trajet"
    result_schema = SERVICE_FEATURES_SCHEMA

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, output)
        self._stations = read_table(spark, source, "gare")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            build_service_features(filter_valid_services(batch_df), self._stations),
            batch=batch_id,
        )


class ServiceUpsertStream(StreamJob):
    """Upserts the latest version of each imported service, however late corrections arrive.

    Messages usually arrive before their import is logged as successful. They are buffered in the
    `pending` table, which is checked against the import log at startup and before each micro-batch.
    """

    input_table = "trajet_feed"
    result_schema = schema(
        FEED_SCHEMA["id_trajet"],
        FEED_SCHEMA["id_message"],
        FEED_SCHEMA["date_maj"],
        *SERVICES_SCHEMA[1:],
    )
    result_key = "id_trajet"

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, output)
        self._source = source
        self.pending = VersionedTable(spark, f"{output}/pending", FEED_SCHEMA)

    def start(
        self, stream_df: DataFrame, *, keep_running: bool = False
    ) -> StreamingQuery:
        if self.pending.exists:
            self._release(self._import_log())
        return super().start(stream_df, keep_running=keep_running)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        imports_df = self._import_log()
        self._release(imports_df)
        if not has_batch(self.pending, batch_id):
            self.pending.append(
                get_pending_messages(batch_df, imports_df), batch=batch_id
            )
        changes_df = get_effective_changes(
            get_accepted_messages(batch_df, imports_df), self.table.read()
        )
        self.table.upsert(changes_df, batch=batch_id)

    def _import_log(self) -> DataFrame:
        """Snapshot the import log so no message is lost if the log changes between reads."""
        return materialize(read_table(self.spark, self._source, "historique_import"))

    def _release(self, imports_df: DataFrame) -> None:
        """Upsert pending messages whose import has since been accepted. Idempotent on restart."""
        accepted_df = get_accepted_messages(self.pending.read(), imports_df)
        if not accepted_df.isEmpty():
            self.table.upsert(get_effective_changes(accepted_df, self.table.read()))
            self.pending.replace(get_pending_messages(self.pending.read(), imports_df))


class FeedQualityStream(StreamJob):
    """Counts total, valid, geolocated (usable for labelling) and late messages by update date."""

    input_table = "trajet_feed"
    result_schema = schema(
        day=DateType(), **dict.fromkeys(_DAILY_COUNT_COLUMNS, BIGINT)
    )
    is_stateful = True

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, output)
        self._source = source
        self._stations = station_dimensions(read_table(spark, source, "gare"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            stream_df.filter(F.isnotnull("date_maj")), "id_message"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        imports_df = read_table(self.spark, self._source, "historique_import")
        messages_df = join_dimensions(
            with_numeric_duration(batch_df),
            {**self._stations, "id_import": imports_df},
            spread_by=["id_message"],
        )
        is_geolocated = great_circle_km(*COORDINATES).isNotNull()
        is_late = F.col("date_import") > F.col("date_maj") + F.expr(
            LATE_ARRIVAL_THRESHOLD
        )
        batch_counts_df = messages_df.groupBy(
            F.col("date_maj").cast("date").alias("day")
        ).agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_valid()).alias("n_valid"),
            F.count_if(is_valid() & is_geolocated).alias("n_located"),
            F.count_if(is_late).alias("n_late"),
        )
        counts_by_day = batch_counts_df.unionByName(self.table.read()).groupBy("day")
        self.table.replace(
            counts_by_day.agg(*(F.sum(c).alias(c) for c in _DAILY_COUNT_COLUMNS)),
            batch=batch_id,
        )


def service_features_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the source's services through `FeatureStream` and return their features."""
    output = output or new_run_dir(spark, "feature-stream")
    return FeatureStream(spark, source, output).backfill(source)


def service_upsert_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the source's feed through `ServiceUpsertStream` and return the latest versions."""
    output = output or new_run_dir(spark, "upsert-stream")
    return ServiceUpsertStream(spark, source, output).backfill(source)


def daily_feed_quality_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the source's feed through `FeedQualityStream` and return the daily counts."""
    output = output or new_run_dir(spark, "quality-stream")
    return FeedQualityStream(spark, source, output).backfill(source)
