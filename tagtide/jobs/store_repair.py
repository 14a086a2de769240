"""Repairs the document store from the archive."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.reconcile import compute_repairs
from tagtide.sources.documents import FileCollection, document_id


def repair_store(
    records: DataFrame, collection: FileCollection, documents: DataFrame | None = None
) -> DataFrame:
    """Insert documents lost in outages and delete duplicates caused by retries; return the applied changes.

    If `documents` (an export of another store) is given, its repaired version replaces the collection.
    Retained documents keep their ids.
    """
    snapshot = collection.log.table.current()
    documents = collection.read(snapshot) if documents is None else documents
    repairs = compute_repairs(records, documents, with_kept=True)
    action = F.col("action")
    retained = repairs.where(action == "keep").select(documents.columns)
    # The random salt keeps new ids from colliding with those of the consumer or any other repair.
    new_id = document_id(
        F.concat(
            F.lit(uuid.uuid4().hex),
            F.to_json(F.struct("timestamp_ms", "hashtags", "copy")),
        )
    )
    inserted = repairs.where(action == "insert").select(
        new_id.alias("doc_id"), "timestamp_ms", "hashtags"
    )
    collection.replace(
        retained.unionByName(inserted, allowMissingColumns=True), snapshot
    )
    return repairs.where(action != "keep").select(
        "action", "doc_id", "timestamp_ms", "hashtags"
    )
