"""Incremental upserts of new and corrected services into the service and feature tables.

Both tables store a version per row and only apply newer changes. Updates are atomic and
idempotent, and write only the changed rows.
"""

import logging
import math
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.corrections import (
    VERSION_SCHEMA,
    get_accepted_messages,
    get_effective_changes,
)
from trackside.plans.services import (
    is_valid,
    build_service_features,
    filter_valid_services,
    with_numeric_duration,
)
from trackside.sources.schemas import (
    BOOLEAN,
    SERVICE_FEATURES_SCHEMA,
    SERVICES_SCHEMA,
    schema,
)
from trackside.sources.scratch import materialize, new_run_dir
from trackside.sources.tables import read_table, read_tables
from trackside.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _with_null_version(services: DataFrame) -> DataFrame:
    return services.withColumns(
        {c.name: F.lit(None).cast(c.dataType) for c in VERSION_SCHEMA}
    )


def merge_imported_services(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rebuild: bool = False
) -> DataFrame:
    """Upsert services from accepted imports into the table at `output`, and return that table.

    The table is initialized from the source services on the first run or when `rebuild` is set.
    The latest message for a service overwrites all its values without cleaning, and `id_message`
    identifies that message.
    """
    output = output or new_run_dir(spark, "services")
    table = VersionedTable(
        spark, output, schema(*SERVICES_SCHEMA, *VERSION_SCHEMA), key="id_trajet"
    )
    if rebuild or not table.exists:
        table.replace(_with_null_version(read_table(spark, source, "trajet")))

    feed, imports = read_tables(spark, source, "trajet_feed", "historique_import")
    changes = materialize(
        get_effective_changes(get_accepted_messages(feed, imports), table.read())
    )
    n_changes, n_inserted = changes.agg(F.count("*"), F.count_if("is_new")).first()
    merge_stats = {
        "inserted": n_inserted,
        "updated": n_changes - n_inserted,
        "ignored_messages": feed.count() - n_changes,
    }
    log.info("Merging the feed: %s", merge_stats)
    if n_changes:
        table.upsert(changes, **merge_stats)
    return table.read().drop("date_maj")


class FeatureStore:
    """Feature table for all valid services, updated incrementally from imports.

    A service invalidated by a correction is kept as a tombstone, so a late-arriving older version
    cannot restore it.
    """

    _SCHEMA = schema(*SERVICE_FEATURES_SCHEMA, *VERSION_SCHEMA, is_deleted=BOOLEAN)

    def __init__(self, spark: SparkSession, path: str, stations: DataFrame):
        self._table = VersionedTable(spark, path, self._SCHEMA, key="id_trajet")
        self._stations = stations

    @property
    def applied(self) -> dict[int, int]:
        """Mapping of each applied import id to its message count when it was applied."""
        return dict(self._table.notes.get("applied", []))

    def create_if_absent(self, services: DataFrame) -> None:
        if not self._table.exists:
            self._table.replace(self._valid_rows(_with_null_version(services)))

    def apply(self, messages: DataFrame, message_counts: Mapping[int, int]) -> None:
        """Recompute features for services changed by `messages` and mark the imports as applied."""
        changes = materialize(get_effective_changes(messages, self._table.read()))
        tombstones = (
            with_numeric_duration(changes)
            .filter(~is_valid().eqNullSafe(True))
            .select("id_trajet", *VERSION_SCHEMA.names, F.lit(True).alias("is_deleted"))
        )
        updates = self._valid_rows(changes).unionByName(
            tombstones, allowMissingColumns=True
        )
        applied = self.applied | dict(message_counts)
        self._table.upsert(
            updates, applied=sorted(applied.items()), last_import=max(applied)
        )

    def features(self) -> DataFrame:
        return (
            self._table.read()
            .filter(~F.col("is_deleted"))
            .select(*SERVICE_FEATURES_SCHEMA.names)
        )

    def _valid_rows(self, services: DataFrame) -> DataFrame:
        features = build_service_features(
            filter_valid_services(services), self._stations
        )
        return features.withColumn("is_deleted", F.lit(False)).select(
            *self._SCHEMA.names
        )


def refresh_features_incrementally(
    spark: SparkSession, source: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Apply pending imports to the feature table at `output`, and return the table.

    The table is built from the source services on the first run. Pending imports are applied in
    ascending id order in up to `instalments` batches, and an interrupted run resumes after the last
    committed batch. An import is pending until all its messages are applied, even if later imports
    succeeded first.
    """
    services, stations, feed, imports = read_tables(
        spark, source, "trajet", "gare", "trajet_feed", "historique_import"
    )
    store = FeatureStore(spark, output or new_run_dir(spark, "feature-store"), stations)
    store.create_if_absent(services)

    accepted = get_accepted_messages(feed, imports)
    message_counts = dict(accepted.groupBy("id_import").count().collect())
    pending = sorted(message_counts.items() - store.applied.items())
    for batch in map(
        dict, batched(pending, max(1, math.ceil(len(pending) / instalments)))
    ):
        log.info("Applying %d imports up to %d", len(batch), max(batch))
        store.apply(accepted.filter(F.col("id_import").isin(*batch)), batch)
    return store.features()
