"""Where a job's inputs and outputs live.

``Sources`` opens the source tables of one directory and builds the trusted
trip rows on demand. ``Lake`` names the layer databases and the shared root
under which tables are written.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.conform import trusted_trips
from ..operators.joins import Dimension
from ..schemas import ANALYTICS_DATABASE, GREEN, RAW_DATABASE, TRUSTED_DATABASE, YELLOW, ZONE_COLUMNS
from ..sources.tables import read_family, read_table


@dataclass
class Sources:
    """The source tables under ``source_dir``."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def family(self, family: str) -> DataFrame:
        return read_family(self.spark, self.source_dir, family)

    @cached_property
    def zones(self) -> Dimension:
        """The zone lookup as a dimension."""
        return Dimension(self.table("taxi_zones").select(*ZONE_COLUMNS))

    def trusted(self, family: str = "yellow") -> DataFrame:
        """Trusted rows of every monthly file of a family (yellow or green)."""
        mapping = {"yellow": YELLOW, "green": GREEN}[family]
        return trusted_trips(self.family(family), self.zones, mapping)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder.

    Taken from ``spark.checkpoint.dir`` when the session names one, else from the
    warehouse folder. Both are settings of the cluster, reachable from every
    executor; a machine-local temporary folder never is.
    """
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a shared folder")


@dataclass(frozen=True)
class Lake:
    """Layer databases and the root folder their tables are written under."""

    root: str
    raw_db: str = RAW_DATABASE
    trusted_db: str = TRUSTED_DATABASE
    analytics_db: str = ANALYTICS_DATABASE
    tag: str = field(default="")

    @classmethod
    def isolated(cls, spark: SparkSession, name: str = "lake") -> "Lake":
        """A lake of its own under the shared root, with databases suffixed by a
        run tag so that its tables never meet another run's."""
        tag = uuid.uuid4().hex[:12]
        root = f"{shared_root(spark)}/{name}-{tag}"
        return cls(
            root=root,
            raw_db=f"{RAW_DATABASE}_{tag}",
            trusted_db=f"{TRUSTED_DATABASE}_{tag}",
            analytics_db=f"{ANALYTICS_DATABASE}_{tag}",
            tag=tag,
        )

    def database_path(self, database: str) -> str:
        return os.path.join(self.root, database) if "://" not in self.root else f"{self.root}/{database}"

    def table_path(self, database: str, table: str) -> str:
        return f"{self.database_path(database)}/{table}"

    def qualified(self, database: str, table: str) -> str:
        return f"`{database}`.`{table}`"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set, one is made under the
    cluster's shared root so ``checkpoint()`` can cut lineage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
