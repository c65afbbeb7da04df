"""Buffer orders for late-arriving customers until a later extract contains a valid customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from custlake.config import Layer
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.plans.silver import get_accepted_customer_ids
from custlake.schemas import ORDER_COLUMNS
from custlake.sinks.incremental import IncrementalTable


class LateOrderBuffer:
    """Route matched orders to the append-only ``accepted`` table and unmatched orders to the ``held`` table."""

    def __init__(self, spark: SparkSession, layer: Layer):
        self.accepted = IncrementalTable(spark, layer, "accepted_orders")
        self.held = IncrementalTable(spark, layer, "held_orders", key="customer_id")

    def load(
        self,
        name: object,
        raw_customers: DataFrame,
        new_orders: DataFrame | None = None,
    ) -> None:
        """Match held orders and any new countable orders against a customer extract.

        Both tables record ``name`` as the batch ID, so loads are idempotent. If a load fails between the two table
        writes, rerun it to complete it.
        """
        if self.held.has(name):
            return
        incomplete_batches = (
            set(self.accepted.batches) - set(self.held.batches) - {str(name)}
        )
        if incomplete_batches:
            raise RuntimeError(
                f"repeat the stopped load {incomplete_batches.pop()} first"
            )
        pending_dfs = [
            df
            for df in (self.held.read() if self.held.exists else None, new_orders)
            if df is not None
        ]
        if not pending_dfs:
            raise ValueError("the first load needs orders")

        orders = union_by_name(pending_dfs).select(*ORDER_COLUMNS)
        matched_orders = lookup_join(
            orders, get_accepted_customer_ids(raw_customers), "customer_id", "left_semi"
        )
        self.accepted.apply(name, matched_orders.select(*ORDER_COLUMNS))

        # Derive the held orders from the committed batch, so a retry with a newer extract cannot drop orders.
        accepted_ids = self.accepted.changes(name).select("customer_id").distinct()
        held_updates = lookup_join(
            orders, accepted_ids, "customer_id", "left_anti"
        ).select(*ORDER_COLUMNS)
        if self.held.exists:
            # A row with a null order_id is a tombstone that removes a released customer from the held table.
            tombstones = (
                self.held.read()
                .select("customer_id")
                .distinct()
                .join(accepted_ids, "customer_id", "left_semi")
            )
            held_updates = union_by_name([held_updates, tombstones])
        self.held.apply(name, held_updates, removed=isnull("order_id"))
