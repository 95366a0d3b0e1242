"""Stored tables on a shared file system, without overwriting in place.

A stored table is a folder of immutable version folders. Writing a new
version never touches what readers are reading, a crash part way leaves a
folder without a commit mark that nothing reads, and a job that restarts
finds its last completed step by listing the marks. This is what lets
the iterative jobs save progress after each step and resume, and lets
"replace the table" keep earlier content readable until nobody needs it.

Only the listing of version folders is read on the driver; data stays in
Spark.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"/v([0-9]{8})-[0-9a-f]{8}$")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    Spark's ``spark.checkpoint.dir`` names a folder that every executor can
    reach. A local session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder
    would not survive losing the machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        import tempfile

        root = tempfile.mkdtemp(prefix="amity-state-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the work root and read back.

    For results that are read more than once, and for aggregates that are
    joined on their key: adaptive execution splits a popular key's rows only
    in joins of sides that were not just aggregated by it.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def check_same_job(spark: SparkSession, work: str, *identity: object) -> None:
    """Record what a work folder is for, and refuse another job's folder.

    Saved steps only fit the input and parameters that they were made from.
    """
    table = VersionedTable(spark, work.rstrip("/") + ".job")
    own = " ".join(str(i) for i in identity)
    if table.last_step() is None:
        table.commit(spark.createDataFrame([(own,)], "job string"), step=0)
    saved = table.read(0, "job string").first()["job"]
    if saved != own:
        raise ValueError(f"{work} holds the steps of another job: {saved!r}, not {own!r}")


class VersionedTable:
    """A table whose versions are immutable folders, found by their commit marks.

    Each version is written by one Spark job to a new folder named after its
    step. Spark's output committer writes the folder's ``_SUCCESS`` file only
    when the job commits, so a listing of those marks is the table's commit
    log: a version that failed half way has no mark and is never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[tuple[int, str]] | None = None

    def _list_committed(self) -> list[tuple[int, str]]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/v*-*/_SUCCESS")
        fs = pattern.getFileSystem(conf)
        found = fs.globStatus(pattern) or []
        steps: dict[int, str] = {}
        for status in found:
            folder = status.getPath().getParent().toString()
            m = _VERSION.search(folder)
            if m:
                step = int(m.group(1))
                steps.setdefault(step, folder)
                steps[step] = min(steps[step], folder)
        return sorted(steps.items())

    def _rows(self) -> list[dict]:
        # One writer per table: the folder is listed once, then kept in step
        # with this object's own commits.
        if self._known is None:
            self._known = self._list_committed()
        return [{"step": s, "folder": f} for s, f in sorted(self._known)]

    def refresh(self) -> None:
        """Forget the cached listing, to see commits made by another writer."""
        self._known = None

    def log(self) -> DataFrame:
        """All committed versions (step, folder)."""
        return self.spark.createDataFrame([(r["step"], r["folder"]) for r in self._rows()], "step long, folder string")

    def last_step(self) -> int | None:
        """The highest committed step, or None for a table never written."""
        rows = self._rows()
        return rows[-1]["step"] if rows else None

    def steps(self) -> list[int]:
        return [r["step"] for r in self._rows()]

    def folder(self, step: int) -> str | None:
        for r in self._rows():
            if r["step"] == step:
                return r["folder"]
        return None

    def commit(
        self, df: DataFrame, step: int | None = None, fmt: str = "parquet", partitionBy: str | None = None, **options
    ) -> int:
        """Write ``df`` as a new version; returns its step.

        With an explicit ``step`` that is already committed, nothing is
        written: replaying a step is a no-op, which makes restarts and
        streaming replays idempotent.
        """
        committed = self.steps()
        if step is None:
            step = (committed[-1] + 1) if committed else 0
        elif step in committed:
            return step
        if step < 0:
            raise ValueError("steps are non-negative")
        folder = f"{self.path}/v{step:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(fmt).options(**options)
        if partitionBy:
            writer = writer.partitionBy(partitionBy)
        writer.save(folder)
        self._rows()
        self._known.append((int(step), folder))
        return step

    def read(self, step: int | None = None, schema: str | None = None) -> DataFrame | None:
        """The version at ``step`` (default: the latest), or None if absent."""
        if step is None:
            step = self.last_step()
        folder = None if step is None else self.folder(step)
        if folder is None:
            return self.spark.createDataFrame([], schema) if schema else None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(folder)

    def read_all(self, schema: str, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Committed versions with their step, for change-log tables.

        Only versions with ``after < step <= upto`` are read; the others are
        not even listed to Spark.
        """
        rows = [
            r for r in self._rows() if (upto is None or r["step"] <= upto) and (after is None or r["step"] > after)
        ]
        if not rows:
            return self.spark.createDataFrame([], schema).withColumn("step", F.lit(None).cast("long"))
        # One scan over all folders; the step is recovered from each file's folder name.
        data = self.spark.read.schema(schema).parquet(*[r["folder"] for r in rows])
        step = F.regexp_extract(F.col("_metadata.file_path"), r"/v([0-9]{8})-[0-9a-f]{8}/", 1).cast("long")
        return data.withColumn("step", step)
