"""The customer list, prepared once for the many small lookups of a stream."""

from pyspark.sql import DataFrame

from orderloom import schema
from orderloom.functions import normalize_id
from orderloom.sources.batch import KeyedBatch
from orderloom.workspace import Workspace, materialize


class CustomerIndex:
    """Customers sorted by cleaned id, so that a batch reads and regroups only those it mentions."""

    def __init__(self, customers: DataFrame):
        keyed = customers.select(
            *schema.CUSTOMERS.names, normalize_id("customer_id").alias("clean_id")
        )
        self._stored = materialize(keyed.sortWithinPartitions("clean_id"))

    def mentioned_in(self, orders: DataFrame, workspace: Workspace) -> DataFrame:
        """The customers whose cleaned id is that of one of the `orders`, stored so that their size is known."""
        clean_ids = orders.select(
            normalize_id("customer_id").alias("clean_id")
        ).distinct()
        mentions = KeyedBatch.store(clean_ids, "clean_id", workspace)
        return workspace.materialize(mentions.matches_in(self._stored).drop("clean_id"))
