"""Stage tracking for long-running jobs, so reruns skip stages whose inputs are unchanged."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.hashes import row_hash
from trackside.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


def fingerprint(rows: DataFrame) -> str:
    """Compute a content fingerprint in a single scan, independent of row order."""
    hashes = row_hash(rows.columns).cast("decimal(38, 0)")
    return "{} {}".format(*rows.agg(F.count("*"), F.sum(hashes)).first())


class StageManifest:
    """Tracks the input digest of each completed stage in the job's output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self._record = VersionedFolder(spark, f"{output}/stages")

    def run(self, name: str, inputs: tuple, stage_fn: Callable[[], object]) -> str:
        """Run the stage unless it is up to date. Return its input digest for downstream stages."""
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()
        if self._record.notes.get(name) == digest:
            log.info("Stage %s is up to date", name)
            return digest
        log.info("Running stage %s", name)
        # Invalidate the old digest first: once the stage starts, its outputs may no longer match it.
        self._record.note(**{name: None})
        stage_fn()
        self._record.note(**{name: digest})
        return digest
