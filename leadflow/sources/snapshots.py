"""A table kept as numbered complete snapshots plus a small commit log.

Each save writes a new folder and, only after Spark has committed it, appends
one row to the ``_commits`` log. Readers take the highest committed version,
so a save that stopped half-way is never read. The store assumes one writer at
a time, as a retry job does. It uses only DataFrame reads and writes, so it
works on any file system Spark can write to.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

_COMMIT_SCHEMA = "kind string, version bigint, path string"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._log = None

    # -- commit log -----------------------------------------------------------
    def entries(self) -> list:
        """The commit log, read once per store object and kept current.

        It is metadata (one small row per commit), and the store has a single
        writer, so later lookups need no Spark job.
        """
        if self._log is None:
            try:
                df = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
                self._log = [(r["kind"], r["version"], r["path"]) for r in df.collect()]
            except AnalysisException:
                self._log = []
        return self._log

    def record(self, *entries: tuple[str, int, str]) -> None:
        """Commit artifacts (kind, version, path): all of them or none."""
        rows = self.spark.createDataFrame(entries, _COMMIT_SCHEMA)
        rows.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        self.entries().extend(entries)

    def committed(self, kind: str, version: int):
        """Path of a committed artifact, or None."""
        paths = [p for k, v, p in self.entries() if k == kind and v == version]
        return max(paths) if paths else None

    def latest_version(self):
        versions = [v for k, v, _ in self.entries() if k == "snapshot"]
        return max(versions) if versions else None

    # -- snapshots ------------------------------------------------------------
    def read(self, version=None) -> DataFrame:
        """The latest complete snapshot, or an empty typed table before the first."""
        if version is None:
            version = self.latest_version()
        if version is None:
            # The condition lets Spark know that the table is empty, and leave out its part of a plan.
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        path = self.committed("snapshot", version)
        return self.spark.read.schema(self.schema).parquet(path)

    def write_uncommitted(self, df: DataFrame, kind: str, version: int) -> str:
        path = f"{self.root}/{kind}-{version:08d}-{uuid.uuid4().hex[:8]}"
        if kind == "snapshot":
            df = df.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            )
        df.write.mode("errorifexists").parquet(path)
        return path

    def save(self, df: DataFrame) -> int:
        """Write df as the next complete snapshot and return its version."""
        latest = self.latest_version()
        version = 1 if latest is None else latest + 1
        path = self.write_uncommitted(df, "snapshot", version)
        self.record(("snapshot", version, path))
        return version

    # -- artifacts tied to a version (attempt logs and the like) --------------
    def save_artifact(self, df: DataFrame, kind: str, version: int) -> DataFrame:
        path = self.write_uncommitted(df, kind, version)
        self.record((kind, version, path))
        return self.spark.read.schema(df.schema).parquet(path)

    def artifact_paths(self, kind: str) -> list:
        """One committed path per version of an artifact kind, in version order."""
        best = {}
        for k, v, p in self.entries():
            if k == kind:
                best[v] = max(best.get(v, p), p)
        return [best[v] for v in sorted(best)]

    def read_all(self, kind: str, schema) -> DataFrame:
        """Union of every committed version of an artifact kind."""
        paths = self.artifact_paths(kind)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_artifact(self, kind: str, version: int, schema):
        path = self.committed(kind, version)
        if path is None:
            return None
        return self.spark.read.schema(schema).parquet(path)
