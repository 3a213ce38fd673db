"""What belongs to a warehouse: tables are files, and a commit says which files count.

A load writes its files to new folders, where no reader looks. Its last step creates
one small file, ``commits/<number>.json``, that names them. So readers see all of a
load or nothing, and a load that fails leaves nothing behind but files without a name.

Of two loads that began at the same state only one can create the next number; the
other takes the new state and builds its tables again. This needs storage that refuses
to create a file twice. On storage that doesn't, run one load at a time.

Some tables only grow: a commit adds folders to them. Others, such as dimensions, are
replaced: the last commit that names them holds.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder on storage every executor can reach.

    Tables live under a generation folder; a full refresh starts the next
    generation instead of deleting the current one.
    """

    root: str
    generation: int = 0

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), f"generation={self.generation}", *parts])

    def new_folder(self, table: str) -> str:
        """A folder for new files of a table, as a commit names it."""
        return f"{table}/part={uuid.uuid4().hex}"


@dataclass(frozen=True)
class State:
    """A warehouse after ``number`` commits."""

    number: int = 0
    batches: dict[str, dict] = field(default_factory=dict)
    added: dict[str, list[str]] = field(default_factory=dict)
    replaced: dict[str, str] = field(default_factory=dict)
    next_fact_key: int = 1


def fs_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = fs_path(spark, path)
    return fs.exists(p)


def current(spark: SparkSession, wh_: Warehouse) -> State:
    """The state after all commits so far."""
    if not exists(spark, wh_.path("commits")):
        return State()
    files = spark.read.text(wh_.path("commits"), wholetext=True).collect()  # one small file per load
    # A load that died while it wrote this file has committed nothing.
    commits = sorted((json.loads(r["value"]) for r in files if r["value"].endswith("}")), key=lambda c: c["number"])
    p, fs = fs_path(spark, wh_.path("commits"))
    numbers = [int(s.getPath().getName().removesuffix(".json")) for s in fs.listStatus(p) if s.getPath().getName().endswith(".json")]
    added: dict[str, list[str]] = {}
    replaced: dict[str, str] = {}
    for commit in commits:
        for table, folder in commit["added"].items():
            added.setdefault(table, []).append(folder)
        replaced |= commit["replaced"]
    return State(
        number=max(numbers, default=0),
        batches={c["batch"]: c["added"] for c in commits},
        added=added,
        replaced=replaced,
        next_fact_key=max((c["next_fact_key"] for c in commits), default=1),
    )


def commit(
    spark: SparkSession,
    wh_: Warehouse,
    state: State,
    batch: str,
    added: dict[str, str] | None = None,
    replaced: dict[str, str] | None = None,
    next_fact_key: int | None = None,
) -> bool:
    """Make written folders part of the warehouse; False if another load has changed ``state`` meanwhile."""
    number = state.number + 1
    content = {"number": number, "batch": batch, "added": added or {}, "replaced": replaced or {}, "next_fact_key": next_fact_key or state.next_fact_key}
    path, fs = fs_path(spark, wh_.path("commits", f"{number:012d}.json"))
    try:
        stream = fs.create(path, False)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    return True


def read_replaced(spark: SparkSession, wh_: Warehouse, state: State, table: str, schema: str) -> DataFrame:
    """A replaced table as of ``state``; an empty one before its first commit."""
    if table not in state.replaced:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(wh_.path(state.replaced[table]))


def read_added(spark: SparkSession, wh_: Warehouse, state: State, table: str, schema: str) -> DataFrame:
    """All committed rows of a growing table as of ``state``."""
    folders = state.added.get(table)
    if not folders:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).option("basePath", wh_.path(table))
    return files.parquet(*[wh_.path(f) for f in folders]).drop("part")
