"""Track the files ingested into a table to prevent double counting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aerotally.sinks.table import Batch, Table
from aerotally.sources.files import SourceSnapshot

_WRITER = "deliveries"


def register_new_files(
    listing_df: DataFrame, ledger: Table, delivery_id: int, max_files: int | None = None
) -> DataFrame:
    """Register files not seen in earlier deliveries under ``delivery_id`` and return them.

    The caller derives the ID from its committed deliveries, so a retry after a crash reuses the
    ID and treats the files registered under it as new. Files beyond ``max_files`` are deferred to
    the next delivery.
    """
    incoming_df = listing_df.withColumn("delivery", lit(delivery_id))
    committed_df = (ledger.read() if ledger.exists() else incoming_df).filter(
        col("delivery") < delivery_id
    )
    new_df = incoming_df.join(committed_df.select("file"), "file", "left_anti")
    if max_files is not None:
        new_df = new_df.orderBy("file").limit(max_files)
    ledger.overwrite(committed_df.unionByName(new_df))
    return ledger.read().filter(col("delivery") == delivery_id).select("file")


def open_delivery(
    snapshot: SourceSnapshot, target: Table, max_files: int | None = None
) -> tuple[DataFrame, Batch]:
    """Register files that are new to ``target``; return their rows and the batch to commit."""
    ledger = Table(target.spark, f"{target.path}/delivered_files")
    batch = Batch(_WRITER, target.last_batch(_WRITER) + 1)
    return (
        snapshot.read(
            register_new_files(snapshot.listing, ledger, batch.number, max_files)
        ),
        batch,
    )
