"""Applying batches of order changes to the landed orders, and to the customer totals that follow from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    sequence,
    struct,
    when,
    zeroifnull,
)

from custlake import schemas
from custlake.config import Layer
from custlake.functions import money
from custlake.functions.dates import midnight
from custlake.operators.ranking import first_per_key
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.plans.gold import ORDER_TOTAL_COLUMNS, aggregate_order_totals
from custlake.plans.silver import PURCHASE_COLUMNS, countable_orders
from custlake.sinks.files import write_files
from custlake.sinks.incremental import TOMBSTONE_COLUMN, IncrementalTable
from custlake.workspace import materialize, allocate_scratch_folder, scratch_scope

# Batches of the totals that are named with this and a date record the as-of date.
_AS_OF_PREFIX = "until-"


def get_order_table(
    spark: SparkSession, layer: Layer, name: str = "merged_orders"
) -> IncrementalTable:
    """The orders, each with the ``changed_at`` and ``update_id`` of the change that it stems from, if any."""
    return IncrementalTable(spark, layer, name, key="order_id")


def get_totals_table(
    spark: SparkSession, layer: Layer, name: str = "customer_totals"
) -> IncrementalTable:
    return IncrementalTable(spark, layer, name, key="customer_id")


def initialize_orders(orders: IncrementalTable, raw_orders: DataFrame) -> None:
    """Publish the extract that the changes start from, unless the table exists."""
    unchanged = {
        "changed_at": lit(None).cast(schemas.TIME),
        "update_id": lit(None).cast(schemas.ID),
    }
    orders.start(raw_orders.withColumns(unchanged))


def merge_updates(orders: IncrementalTable, updates: DataFrame) -> None:
    """Apply, in order, every batch in ``updates`` that the table has not recorded yet."""
    for (batch_no,) in sorted(updates.select("batch_no").distinct().collect()):
        if not orders.has(batch_no):
            winners = _get_latest_changes(
                orders, updates.filter(col("batch_no") == batch_no)
            )
            orders.apply(batch_no, winners, removed=col("change_kind") == "delete")


def _get_latest_changes(orders: IncrementalTable, batch: DataFrame) -> DataFrame:
    """Each order's latest entry, unless a later change has been applied before. That includes a later delete."""
    entries = batch.filter(isnotnull("order_id"))
    applied = orders.unmerged().filter(isnotnull("update_id"))
    touched = entries.select("order_id").distinct()
    rivals = applied.select("order_id", "changed_at", "update_id").join(
        touched, "order_id"
    )
    latest = [desc("changed_at"), desc("update_id"), asc_nulls_first("batch_no")]
    return first_per_key(union_by_name([entries, rivals]), ["order_id"], latest).filter(
        isnotnull("batch_no")
    )


def get_totals_as_of_date(totals: IncrementalTable) -> date:
    """The as-of date that the stored totals stand at."""
    return max(
        date.fromisoformat(batch.removeprefix(_AS_OF_PREFIX))
        for batch in totals.batches
        if batch.startswith(_AS_OF_PREFIX)
    )


def update_totals(
    totals: IncrementalTable, orders: IncrementalTable, as_of: date
) -> None:
    """Bring the totals forward to ``as_of``, and then store what each new batch of order changes makes of them.

    However many batches are due, the stored orders are searched once for the earlier forms of the changed ones.
    """
    pending = [batch for batch in orders.batches if not totals.has(batch)]
    earlier = orders.before(pending[0]) if pending else orders.read()
    if not totals.exists or as_of != get_totals_as_of_date(totals):
        _advance_totals(as_of, totals, earlier)
    if not pending:
        return
    with scratch_scope(earlier.sparkSession):
        changes = orders.changes(*pending).withColumn(
            "step", array_position(lit(pending), col("batch"))
        )
        altered = materialize(
            _compute_changed_totals(
                totals.read(), earlier, changes, len(pending), as_of
            ),
            "altered-totals",
        )
        for step, batch in enumerate(pending, start=1):
            totals.apply(
                batch,
                altered.filter(col("step") == step),
                removed=col("total_orders") == 0,
            )


def get_changed_totals_per_batch(totals: IncrementalTable) -> DataFrame:
    """The totals that each batch of order changes has altered, as it left them."""
    altered = totals.changes().filter(~col("batch").startswith(_AS_OF_PREFIX))
    return altered.select(
        col("batch").try_cast("int").alias("batch_no"),
        "customer_id",
        *ORDER_TOTAL_COLUMNS,
    )


def _advance_totals(as_of: date, totals: IncrementalTable, orders: DataFrame) -> None:
    """Start the totals of ``orders``, or take in those orders whose date has come since the totals were counted."""
    batch = f"{_AS_OF_PREFIX}{as_of}"
    countable = countable_orders(orders, as_of)
    if not totals.exists:
        totals.apply(batch, aggregate_order_totals(countable))
        return
    earlier = get_totals_as_of_date(totals)
    if as_of < earlier:
        raise ValueError(f"{totals.view} already counts the orders until {earlier}")
    due = aggregate_order_totals(
        countable.filter(col("order_date") > midnight(earlier))
    ).withColumn("is_due", lit(True))
    summed = (
        union_by_name([due, totals.read()])
        .groupBy("customer_id")
        .agg(*_totals_aggregates(), bool_or("is_due").alias("is_due"))
    )
    totals.apply(batch, summed.filter("is_due"))


def _compute_changed_totals(
    stored: DataFrame, earlier: DataFrame, changes: DataFrame, steps: int, as_of: date
) -> DataFrame:
    """For each ``step`` of the changes, the totals that differ from those of the step before.

    A customer's totals are those of the orders that no step touches, plus the forms that the others have at the time.
    """
    step = col("step")
    countable = countable_orders(earlier, as_of).select(*PURCHASE_COLUMNS)
    changed = materialize(
        changes.groupBy("order_id").agg(collect_set(step).alias("changed_in")),
        "changed-orders",
    )
    new_forms = countable_orders(changes.filter(~col(TOMBSTONE_COLUMN)), as_of).select(
        *PURCHASE_COLUMNS, step
    )
    forms = lookup_join(
        union_by_name([countable.withColumn("step", lit(0)), new_forms]),
        changed,
        "order_id",
    )
    replaced_in = array_min(F.filter("changed_in", lambda later: later > step))
    forms = materialize(
        forms.withColumn("last_step", coalesce(replaced_in - 1, lit(steps))),
        "order-forms",
    )

    untouched = _compute_baseline_totals(stored, forms, countable, changed)
    spans = union_by_name(
        [
            untouched.withColumns({"step": lit(0), "last_step": lit(steps)}),
            aggregate_order_totals(forms, "step", "last_step"),
        ]
    )
    by_step = spans.withColumn("step", explode(sequence(step, "last_step"))).groupBy(
        "customer_id", "step"
    )
    previous = lag(struct(*ORDER_TOTAL_COLUMNS)).over(
        Window.partitionBy("customer_id").orderBy(step)
    )
    compared = by_step.agg(*_totals_aggregates()).withColumn("previous", previous)
    return compared.filter(
        (step > 0) & ~struct(*ORDER_TOTAL_COLUMNS).eqNullSafe(col("previous"))
    ).drop("previous")


def _compute_baseline_totals(
    stored: DataFrame, forms: DataFrame, countable: DataFrame, changed: DataFrame
) -> DataFrame:
    """The stored totals of the customers in ``forms``, less the earlier forms of their changed orders.

    Count and spend follow by subtraction. A date cannot, so the orders are read again for just those customers who
    lose their first or last order and keep others.
    """

    def earlier(value: str) -> Column:
        return when(col("step") == 0, col(value))

    lost = forms.groupBy("customer_id").agg(
        count(earlier("order_id")).alias("lost_orders"),
        money.total(earlier("total_amount")).alias("lost_spend"),
        F.min(earlier("order_date")).alias("lost_first"),
        F.max(earlier("order_date")).alias("lost_last"),
    )
    left = lost.join(stored, "customer_id", "left").select(
        "customer_id",
        (zeroifnull("total_orders") - col("lost_orders")).alias("total_orders"),
        money.cast_total(money.cast_total("total_spend") - col("lost_spend")).alias(
            "total_spend"
        ),
        nullif("first_order_date", "lost_first").alias("first_order_date"),
        nullif("last_order_date", "lost_last").alias("last_order_date"),
    )
    lacks_date = (col("total_orders") > 0) & (
        isnull("first_order_date") | isnull("last_order_date")
    )
    written = write_files(
        left,
        allocate_scratch_folder(left.sparkSession, "totals"),
        metrics={"open": count_if(lacks_date)},
    )
    if not written.metrics["open"]:
        return written.read()
    theirs = lookup_join(
        countable,
        written.read().filter(lacks_date).select("customer_id"),
        "customer_id",
        "left_semi",
    )
    dates = aggregate_order_totals(theirs.join(changed, "order_id", "left_anti")).drop(
        "total_orders", "total_spend"
    )
    return union_by_name([written.read(), dates])


def _totals_aggregates() -> list[Column]:
    """Aggregates that combine several rows of totals."""
    return [
        F.sum("total_orders").alias("total_orders"),
        money.total("total_spend").alias("total_spend"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ]
