"""Track account version history across successive full customer exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.columns import filter_not_null
from tillstream.operators.joins import LookupTable
from tillstream.sinks.tables import ReplaceableTable
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed, resolve_output_dir

HISTORY_SCHEMA = (
    f"{schemas.to_ddl(schemas.ACCOUNTS_SCHEMA)}, valid_from int, valid_to int"
)


class AccountHistory:
    """A type 2 slowly changing dimension (SCD). A version is a distinct row with a non-null id.

    `valid_from` is the number of the first export containing the version, and `valid_to` that of
    the first later export without it. An id may have several current versions, and a version that
    reappears gets a new row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ReplaceableTable(spark, path, HISTORY_SCHEMA)

    def latest_export(self) -> int:
        """Return the number of the last merged export, or 0 if there is none."""
        return max(
            (int(version.label) for version in self._table.log.live()), default=0
        )

    def merge(self, export: DataFrame, export_number: int) -> None:
        """Expire versions missing from the export and insert new ones. Skip stale export numbers."""
        if export_number <= self.latest_export():
            return
        # Joining on a struct gives an exact, null-safe comparison of all five columns.
        version = F.struct(*schemas.ACCOUNTS_SCHEMA.names).alias("account")
        history = self._table.read()
        is_current = F.col("valid_to").isNull()
        incoming = filter_not_null(export, "id").select(
            version, F.lit(export_number).alias("export")
        )
        current = history.filter(is_current).select(version, "valid_from")
        merged = current.join(incoming.distinct(), "account", "full").select(
            "account.*",
            F.coalesce("valid_from", "export").alias("valid_from"),
            F.when(F.col("export").isNull(), export_number).alias("valid_to"),
        )
        self._table.replace(
            merged.union(history.filter(~is_current)), Batch(str(export_number))
        )

    def read(self) -> DataFrame:
        """Return all versions, with each id's `account_status` as of the latest export.

        The status is "closed" if the id has no current version, "opened" if it was absent from
        the previous export, and otherwise "changed" or "kept".
        """
        latest = self.latest_export()
        history = self._table.read()
        is_current = F.col("valid_to").isNull()
        is_new = F.col("valid_from") == latest
        is_newly_expired = F.col("valid_to").eqNullSafe(latest)
        status = (
            F.when(~F.bool_or(is_current), "closed")
            .when(~F.bool_or(is_newly_expired | (is_current & ~is_new)), "opened")
            .when(F.bool_or(is_new | is_newly_expired), "changed")
            .otherwise("kept")
        )
        statuses = checkpointed(
            history.groupBy("id").agg(status.alias("account_status"))
        )
        return LookupTable(statuses, "id").join(history)


def customer_account_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the two customer exports and return every account version with its account status."""
    history = AccountHistory(
        spark, f"{resolve_output_dir(spark, output)}/account_history"
    )
    for export_number, table_name in enumerate(
        ("customer_accounts_earlier", "customer_accounts"), 1
    ):
        history.merge(read_table(spark, tables, table_name), export_number)
    return history.read()
