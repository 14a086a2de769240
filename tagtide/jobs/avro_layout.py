"""Reads and migrates the legacy archive layout, in which each field of a record is a separate Avro datum."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import avro
from tagtide.jobs.trend_table import TrendTable
from tagtide.scratch import materialize
from tagtide.sources.archive import Archive, dated_since
from tagtide.sources.table import Table

_DATUM_COLUMNS = ("timestamp_avro", "hashtags_avro")


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the migration quarantine table, which holds undecodable rows with their original bytes and source."""
    return Table(spark, path, f"{schemas.AVRO_RECORDS}, source string")


def decode_legacy_layout(legacy_records: DataFrame) -> DataFrame:
    """Decode the two Avro datum columns, adding `timestamp_ms`, `hashtags` and `corrupt`."""
    return legacy_records.select("*", avro.decode_record(*map(F.col, _DATUM_COLUMNS)))


@dataclass(frozen=True)
class DecodedArchive:
    """Decodes legacy Avro rows on read, so that trends can be computed before a migration.

    The legacy layout is not partitioned by day, so every read decodes all rows. Corrupt rows are skipped.
    """

    old_records: DataFrame

    def read(self, since_ms: int | None = None) -> DataFrame:
        """Return all decodable records, or only those with a valid event time at or after `since_ms`."""
        records = (
            decode_legacy_layout(self.old_records)
            .where(~F.col("corrupt"))
            .select("timestamp_ms", "hashtags")
        )
        return records if since_ms is None else records.where(dated_since(since_ms))

    def complete_from_ms(self) -> int:
        """Return 0, since records never expire in the legacy layout."""
        return 0


def migrate_legacy_layout(
    legacy_records: DataFrame,
    archive: Archive,
    quarantine: Table,
    source: str,
    trends: TrendTable | None = None,
) -> None:
    """Load decodable legacy rows into a typed archive, which may be in use, and quarantine the corrupt rows.

    Both targets record the `source` name, so reruns are idempotent, even after an interruption. Other legacy
    archives can be loaded under other names. If `trends` is given, the days that gained records are recomputed.
    """
    is_corrupt = F.col("corrupt")
    bytes_if_corrupt = {
        column: F.when(is_corrupt, F.col(column)) for column in _DATUM_COLUMNS
    }
    decoded = materialize(
        decode_legacy_layout(legacy_records).withColumns(bytes_if_corrupt)
    )
    archive.load(decoded.frame.where(~is_corrupt), source)
    snapshot = quarantine.current()
    if source not in (migrated_sources := snapshot.marks.get("sources", [])):
        corrupt_records = decoded.frame.where(is_corrupt).withColumn(
            "source", F.lit(source)
        )
        snapshot.publish(
            corrupt_records, marks={"sources": [*migrated_sources, source]}
        )
    decoded.discard()
    if trends:
        trends.refresh(archive)
