"""A customer analytics lakehouse on Apache Spark.

Operational tables and document collections are ingested as Parquet (bronze), cleaned and validated (silver) and
transformed into an order fact table and a customer profile (gold). Audits, change processing, reports, streaming
jobs and models share the same business rules.
"""

from custlake.config import Environment, JobConfig, Layer
from custlake.session import build_session

__all__ = ["Environment", "JobConfig", "Layer", "build_session"]
