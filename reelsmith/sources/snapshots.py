"""Published snapshots of the five tables.

A load writes every table of a run into a new folder ``<root>/snapshots/<run_id>``
and, once all tables are written and audited, a ``_PUBLISHED`` marker.  Readers
open the latest folder that has the marker, so a failed or interrupted run never
replaces what readers see, and a rerun never appends to an earlier snapshot.  The marker
names the input folder that the tables were built from, where they come from one.

Paths go through Hadoop's FileSystem API, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import checkpoint_root

MARKER = "_PUBLISHED"
TABLE_NAMES = ("movies", "genres", "movie_genres", "users", "ratings")
_PAIR = ["user_id", "movie_id"]


def shared_root(spark: SparkSession, subfolder: str = "reelsmith") -> str:
    """Folder for published tables under the session's shared checkpoint folder.

    The cluster names that folder in ``spark.checkpoint.dir``; a SparkContext
    checkpoint folder set at runtime is the fallback.
    """
    return f"{checkpoint_root(spark)}/{subfolder}"


def new_run_id() -> str:
    """Sortable id of a load run: UTC time, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def snapshot_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{run_id}"


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write one table of a run into its new snapshot folder (never over existing data)."""
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def write_tables(df: DataFrame, folder: str, names: list[str], schemas: Mapping[str, T.StructType | str] = schemas.TABLES) -> None:
    """Write several tables of a run in one pass; the column ``table`` names the one a row belongs to.

    Each table keeps the columns of its schema when it is read; the others are null in its rows.
    """
    spark, together = df.sparkSession, f"{folder}/_{uuid.uuid4().hex}"
    df.write.partitionBy("table").parquet(together)
    for name in names:
        fs, written = _fs(spark, f"{together}/table={name}")
        if fs.exists(written):
            fs.rename(written, _fs(spark, f"{folder}/{name}")[1])
        else:
            write_table(spark.createDataFrame([], schemas[name]), folder, name)


#: Updates kept beside the parts of a table before they are merged into them.
MOST_LATER = 16


class PartedTable:
    """A table dealt into parts by the hash of a column, so that an update rewrites only those it touches.

    A small file lists the folder of every part.  Snapshots share the parts that stay the same.
    Updates of ratings may also be kept beside the parts, in the folders ``later``; readers then see
    the latest row of each user and movie.
    """

    def __init__(self, spark: SparkSession, name: str, key: str, count: int, folders: dict[int, str], later: list[str] | None = None):
        self.spark, self.name, self.key, self.count, self.folders, self.later = spark, name, key, count, folders, later or []

    @classmethod
    def open(cls, spark: SparkSession, folder: str, name: str) -> PartedTable:
        """The parted table of a snapshot; one that is stored as a whole has a single part."""
        if not exists(spark, f"{folder}/{name}.parts"):
            return cls(spark, name, "", 1, {0: f"{folder}/{name}"})
        listed = json.loads(_text(spark, f"{folder}/{name}.parts"))
        return cls(spark, name, listed["key"], listed["count"], {int(part): where for part, where in listed["folders"].items()}, listed.get("later"))

    def rows(self, parts: list[int] | None = None, line_numbers: bool = False, pairs: DataFrame | None = None) -> DataFrame:
        """All rows, or those of some parts, or of some pairs of user and movie."""
        wanted = [where for part, where in self.folders.items() if parts is None or part in parts]
        schema = _columns(self.name, line_numbers)
        found = self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)
        found = found if pairs is None else found.join(pairs, _PAIR, "left_semi")
        if not self.later:
            return found
        updates = reduce(DataFrame.unionByName, [
            self.spark.read.schema(schema).parquet(where).withColumn("_update", F.lit(i)) for i, where in enumerate(self.later)])
        latest = Window.partitionBy(*_PAIR).orderBy(F.col("_update").desc())
        updates = updates.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", "_update")
        updates = updates if parts is None else updates.where(self.part().isin(parts))
        updates = updates if pairs is None else updates.join(pairs, _PAIR, "left_semi")
        return found.join(updates.select(*_PAIR), _PAIR, "left_anti").select(*schema.names).unionByName(updates.select(*schema.names))

    def updated(self, rows: DataFrame, folder: str) -> PartedTable:
        """Keep ``rows``, which replace those of the same user and movie, beside the parts, and list the table in ``folder``."""
        where = f"{folder}/{self.name}.later"
        rows.write.parquet(where)
        table = PartedTable(self.spark, self.name, self.key, self.count, self.folders, [*self.later, where])
        if len(table.later) > MOST_LATER:
            return table.dealt(self.key, self.count, folder)
        table.list_in(folder)
        return table

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int") if self.count > 1 else F.lit(0)

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Numbers of the parts that hold the keys of ``rows``."""
        return sorted(r.part for r in rows.select(self.part().alias("part")).distinct().collect())

    def dealt(self, key: str, count: int, folder: str) -> PartedTable:
        """The same rows in ``count`` parts."""
        return PartedTable(self.spark, self.name, key, count, {}).replaced(self.rows(), list(range(count)), folder)

    def replaced(self, rows: DataFrame, parts: list[int], folder: str, updates: DataFrame | None = None,
                 counted: Observation | None = None) -> PartedTable:
        """Write ``rows``, all that some parts now hold, below ``folder``, and list the table there.

        ``updates`` come in the place of rows with the same user and movie, in the same shuffle.
        ``counted`` gets ``changed``, the number of rows that an update replaces with other values.
        """
        target = f"{folder}/{self.name}.rows"
        values = F.struct(*[name for name in rows.columns if name not in _PAIR])
        if updates is not None:
            rows = rows.withColumn("_update", F.lit(0)).unionByName(updates.withColumn("_update", F.lit(1)))
        # With tasks to spare, few of them get several parts.
        rows = rows.withColumn("part", self.part()).repartition(max(1, 4 * len(parts)), "part")
        if updates is not None:
            latest = Window.partitionBy("part", *_PAIR).orderBy(F.col("_update").desc())
            rank = F.row_number().over(latest)
            if counted is None:
                rows = rows.withColumn("_rank", rank).where("_rank = 1")
            else:
                rows = rows.withColumns({"_rank": rank, "_old": F.lead(values).over(latest)}).where("_rank = 1").observe(
                    counted, F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(values)).alias("changed")).drop("_old")
            rows = rows.drop("_rank", "_update")
        rows.write.partitionBy("part").parquet(target)
        written = {int(name.removeprefix("part=")): f"{target}/{name}" for name in subfolders(self.spark, target) if name.startswith("part=")}
        kept = {part: where for part, where in self.folders.items() if part not in parts}
        table = PartedTable(self.spark, self.name, self.key, self.count, kept | written)
        table.list_in(folder)
        return table

    def list_in(self, folder: str) -> None:
        """Make the table part of the snapshot ``folder``."""
        touch(self.spark, f"{folder}/{self.name}.parts", json.dumps({"key": self.key, "count": self.count, "folders": self.folders, "later": self.later}))


def _columns(name: str, line_numbers: bool) -> T.StructType:
    return T.StructType([*schemas.TABLES[name], *([T.StructField("seq", T.LongType())] if line_numbers else [])])


def read_table(spark: SparkSession, folder: str, name: str, line_numbers: bool = False) -> DataFrame:
    """A table of a snapshot; with ``line_numbers`` also ``seq``, the feed line of each movie or rating of a full refresh."""
    if exists(spark, f"{folder}/{name}.parts"):
        return PartedTable.open(spark, folder, name).rows(line_numbers=line_numbers)
    reader = spark.read.schema(_columns(name, line_numbers)) if name in schemas.TABLES else spark.read
    return reader.parquet(f"{folder}/{name}")


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file, which is empty or holds ``text``."""
    fs, p = _fs(spark, path)
    file = fs.create(p, True)
    file.write(bytearray(text, "utf-8"))
    file.close()


def _text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    file = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()


def _full_path(spark: SparkSession, folder: str) -> str:
    fs, p = _fs(spark, folder)
    return fs.makeQualified(p).toString()


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly under ``folder`` (none if it does not exist)."""
    fs, base = _fs(spark, folder)
    if not fs.exists(base):
        return []
    return [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]


def files_fingerprint(spark: SparkSession, *tables: DataFrame | None) -> str:
    """Digest of the names, sizes and times of all files that some tables are read from."""
    found = []
    for table in tables:
        files = sorted(table.inputFiles()) if table is not None else []
        status = {}
        for parent in {file.rpartition("/")[0] for file in files}:
            fs, p = _fs(spark, parent)
            status |= {s.getPath().toUri().toString(): (s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)}
        found.append([(file, status.get(_plain(file))) for file in files])
    return hashlib.sha256(json.dumps(found).encode()).hexdigest()


def _plain(file: str) -> str:
    return re.sub(r"^file:/+", "file:/", file)


def step_record(spark: SparkSession, folder: str, step: str) -> dict | None:
    """What a snapshot notes about a finished step of its load."""
    return json.loads(_text(spark, f"{folder}/_{step}")) if exists(spark, f"{folder}/_{step}") else None


def finished_step(spark: SparkSession, folder: str, step: str, fingerprint: str | None, names: list[str],
                  run: Callable[[], dict[str, int]]) -> dict[str, int]:
    """Do one step of a load, which writes the tables ``names``, or take over what a stopped load did.

    The step's record in ``folder`` holds the counts that ``run`` returns and the fingerprint of its
    inputs.  If a snapshot beside this one was never audited and its record has the same
    fingerprint, its tables become part of this snapshot.  Without a fingerprint every step runs.
    """
    root, _, own = folder.rpartition("/")
    for name in sorted(subfolders(spark, root), reverse=True) if fingerprint else []:
        earlier = f"{root}/{name}"
        # An audited snapshot was not stopped; if it stayed unpublished, its tables are at fault.
        if name == own or exists(spark, f"{earlier}/audit"):
            continue
        record = step_record(spark, earlier, step)
        if record and record["fingerprint"] == fingerprint:
            for table in names:
                PartedTable.open(spark, earlier, table).list_in(folder)
            break
    else:
        record = {"fingerprint": fingerprint, "counts": run()}
    touch(spark, f"{folder}/_{step}", json.dumps(record))
    return record["counts"]


def publish(spark: SparkSession, folder: str, inputs: str | None = None) -> None:
    """Mark a fully written and audited snapshot, built from the folder ``inputs``, as readable."""
    touch(spark, f"{folder}/{MARKER}", _full_path(spark, inputs) if inputs else "")


def published_snapshots(spark: SparkSession, root: str, inputs: str | None = None) -> Iterator[str]:
    """Published snapshot folders under ``root``, newest first; only those built from ``inputs`` if given."""
    wanted = _full_path(spark, inputs) if inputs else None
    for name in sorted(subfolders(spark, f"{root.rstrip('/')}/snapshots"), reverse=True):
        folder = f"{root.rstrip('/')}/snapshots/{name}"
        if exists(spark, f"{folder}/{MARKER}") and wanted in (None, _text(spark, f"{folder}/{MARKER}")):
            yield folder


def latest_snapshot(spark: SparkSession, root: str, inputs: str | None = None) -> str | None:
    """The newest published snapshot folder under ``root``, of those built from ``inputs`` if given, or None."""
    return next(published_snapshots(spark, root, inputs), None)


def open_tables(spark: SparkSession, root: str, names=TABLE_NAMES, inputs: str | None = None) -> dict[str, DataFrame]:
    """Register the latest published tables, of ``inputs`` if given, as temp views for ad hoc SQL and return them."""
    folder = latest_snapshot(spark, root, inputs)
    if folder is None:
        raise FileNotFoundError(f"no published snapshot {f'of {inputs} ' if inputs else ''}under {root}")
    tables = {}
    for name in names:
        df = read_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables
