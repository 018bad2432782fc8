"""Resolve late and out-of-order service updates from imports to the latest version.

Versions are ordered by `date_maj` (nulls first), then by `id_message`. For the same `date_maj`, a
stored row without a message id is older than any message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.domain import ACCEPTED_IMPORT_STATUSES
from trackside.operators.lookup import join_dimensions
from trackside.sources.schemas import FEED_SCHEMA, schema

VERSION_SCHEMA = schema(FEED_SCHEMA["date_maj"], FEED_SCHEMA["id_message"])


def is_accepted() -> Column:
    """Return an import log predicate that is true if the import was loaded into the database."""
    return F.lower("statut").isin(*ACCEPTED_IMPORT_STATUSES)


def get_accepted_messages(feed: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the messages that have a service id and belong to an accepted import."""
    return _with_import_status(feed, imports).filter("_accepted").select(*feed.columns)


def get_pending_messages(feed: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the otherwise valid messages whose import is not yet logged or accepted."""
    is_pending = F.isnull("_accepted") & F.isnotnull("id_import")
    return _with_import_status(feed, imports).filter(is_pending).select(*feed.columns)


def _with_import_status(feed: DataFrame, imports: DataFrame) -> DataFrame:
    accepted = imports.filter(is_accepted()).select(
        "id_import", F.lit(True).alias("_accepted")
    )
    valid_messages = feed.filter(F.isnotnull("id_trajet"))
    return join_dimensions(
        valid_messages, {"id_import": accepted}, spread_by=["id_message"]
    )


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message for each service.

    With partial aggregation, each task shuffles only its latest message per service.
    """
    value_columns = [name for name in messages.columns if name != "id_trajet"]
    latest = F.max_by(F.struct(*value_columns), F.struct(*VERSION_SCHEMA.names))
    return (
        messages.groupBy("id_trajet")
        .agg(latest.alias("newest"))
        .select("id_trajet", "newest.*")
    )


def get_effective_changes(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest versions that are newer than the stored rows; `is_new` marks inserts.

    Messages that were already applied are not newer, so replaying them is idempotent.
    """
    stored_versions = stored.select(
        "id_trajet", F.struct(*VERSION_SCHEMA.names).alias("_stored")
    )
    is_new = F.isnull("_stored")
    return (
        get_latest_versions(messages)
        .join(stored_versions, "id_trajet", "left")
        .filter(is_new | (F.struct(*VERSION_SCHEMA.names) > F.col("_stored")))
        .withColumn("is_new", is_new)
        .drop("_stored")
    )
