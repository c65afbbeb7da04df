"""Full refresh of an environment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from custlake.config import SOURCE_DATABASES, Environment
from custlake.plans import ingest
from custlake.plans.crawl import crawl
from custlake.plans.gold import run_gold
from custlake.plans.silver import run_silver
from custlake.session import run_concurrently
from custlake.sinks.files import WriteCallback, log_preview
from custlake.sources.relational import RelationalSource


def publish_layers(
    spark: SparkSession,
    env: Environment,
    as_of: date,
    on_write: WriteCallback = log_preview,
    *,
    max_shrink: float | None = None,
) -> None:
    """Publish silver from bronze and then gold from silver, each as an atomic release.

    If interrupted at any point, the existing tables stay readable and a retry completes the refresh.
    """
    silver_results = run_silver(
        spark, env.silver_job(as_of, atomic=True, max_shrink=max_shrink), on_write
    )
    run_gold(
        spark,
        env.gold_job(as_of, atomic=True, max_shrink=max_shrink),
        on_write,
        order_rows=silver_results["orders"].rows,
    )


def refresh(
    spark: SparkSession,
    env: Environment,
    source: RelationalSource,
    collections: Mapping[str, DataFrame],
    as_of: date,
    databases: Sequence[str] = SOURCE_DATABASES,
    *,
    exports: Mapping[str, DataFrame] | None = None,
    count_tolerance: float = 0.0,
    on_conflict: str = "string",
    max_shrink: float | None = None,
) -> None:
    """Ingest all sources concurrently, register the bronze tables, and publish silver and gold.

    Each stage reads only the stored output of the previous stage, and a failure prevents later stages from starting.
    """
    exports = exports or {}
    ingest_tasks = [
        partial(
            ingest.ingest_databases,
            spark,
            source,
            env.bronze,
            databases,
            count_tolerance=count_tolerance,
        ),
        partial(
            ingest.ingest_collections,
            spark,
            collections,
            env.bronze,
            on_conflict=on_conflict,
        ),
        *[
            partial(ingest.ingest_export, export, name, env.bronze)
            for name, export in exports.items()
        ],
    ]
    run_concurrently(spark, lambda task: task(), ingest_tasks)
    crawl(
        spark,
        ingest.landing_folders(env.bronze, databases, [*collections, *exports]),
        env.bronze,
    )
    publish_layers(spark, env, as_of, max_shrink=max_shrink)
