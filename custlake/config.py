"""Per-environment storage locations and job configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

ENVIRONMENTS = ("dev", "qa", "prod")
DEFAULT_PREFIX = "customer_analytics"

# Source databases and the landing zone folder for each source type.
SOURCE_DATABASES = ("UserService", "OrderService", "ProductService")
RELATIONAL_FOLDER = "mysql-data"
DOCUMENT_FOLDER = "dynamodb-data"


def quoted(identifier: str) -> str:
    """Quote one database, table or column name for Spark."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Layer:
    """A catalog database and the storage path for its tables."""

    database: str
    path: str

    def table(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def folder(self, *names: str) -> str:
        """Return a path inside the layer. Names may come from a source system, so path traversal is rejected."""
        for name in names:
            if name in ("", ".", "..") or "/" in name:
                raise ValueError(f"{name!r} cannot be used as a folder name")
        return "/".join([self.path.rstrip("/"), *names])


@dataclass(frozen=True)
class Environment:
    """A deployment environment, with databases suffixed by ``name`` and files stored under ``<root>/<name>``."""

    name: str
    root: str
    prefix: str = DEFAULT_PREFIX

    def __post_init__(self) -> None:
        if self.name not in ENVIRONMENTS:
            raise ValueError(
                f"unknown environment {self.name!r}; expected one of {', '.join(ENVIRONMENTS)}"
            )

    def layer(self, name: str) -> Layer:
        return Layer(
            f"{self.prefix}_{name}_{self.name}",
            f"{self.root.rstrip('/')}/{self.name}/{name}",
        )

    @property
    def bronze(self) -> Layer:
        return self.layer("bronze")

    @property
    def silver(self) -> Layer:
        return self.layer("silver")

    @property
    def gold(self) -> Layer:
        return self.layer("gold")

    @property
    def quarantine(self) -> Layer:
        return self.layer("quarantine")

    @property
    def control(self) -> Layer:
        return self.layer("control")

    @property
    def models(self) -> Layer:
        return self.layer("models")

    def silver_job(
        self, as_of: date, *, atomic: bool = False, max_shrink: float | None = None
    ) -> JobConfig:
        source, target = self.bronze.database, self.silver
        return JobConfig(
            f"silver_{self.name}",
            source,
            target.database,
            target.path,
            as_of,
            atomic,
            max_shrink,
        )

    def gold_job(
        self, as_of: date, *, atomic: bool = False, max_shrink: float | None = None
    ) -> JobConfig:
        source, target = self.silver.database, self.gold
        return JobConfig(
            f"gold_{self.name}",
            source,
            target.database,
            target.path,
            as_of,
            atomic,
            max_shrink,
        )


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a silver or gold job.

    ``as_of`` replaces the wall clock so that runs are reproducible. With ``atomic``, the existing tables stay readable
    until all new ones are written. With ``max_shrink``, they are also retained if any table's row count drops by more
    than that fraction; see :class:`custlake.sinks.release.Release`.
    """

    job_name: str
    input_database: str
    output_database: str
    target_path: str
    as_of: date
    atomic: bool = False
    max_shrink: float | None = None

    @property
    def output(self) -> Layer:
        return Layer(self.output_database, self.target_path)

    def input_table(self, name: str) -> str:
        return f"{quoted(self.input_database)}.{quoted(name)}"
