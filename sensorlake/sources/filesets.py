"""Which files of a reading archive count, changed in one step.

Streams only ever add files to an archive. Jobs that rewrite it store the new
rows in a folder below ``_filesets`` and then publish the next file set: a
small text that names those folders and the streamed files they replace.
Readers take the newest file set and, besides, every streamed file that it
doesn't replace. A stop at any moment leaves the old set or the new one, and
files that a stream adds later are read as they come. Readers that know
nothing of file sets keep seeing the streamed files, each reading once.

Replaced files are not deleted. ``FileSet.replaced`` names them for a
retention job.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.streaming import storage

FOLDER = "_filesets"


@dataclass(frozen=True)
class FileSet:
    """Folders that hold readings and summaries, and the names of the streamed files that these replace."""

    version: int = 0
    readings: tuple[str, ...] = ()
    summaries: tuple[str, ...] = ()
    replaced: tuple[str, ...] = ()


def current(spark: SparkSession, path: str) -> FileSet:
    """The newest file set of the archive in ``path``; an empty one if it was never rewritten."""
    folder = f"{path.rstrip('/')}/{FOLDER}"
    versions = [int(name.removesuffix(".json")) for name in storage.list_names(spark, folder) if name.endswith(".json")]
    if not versions:
        return FileSet()
    stored = json.loads(storage.read_text(spark, f"{folder}/{max(versions)}.json"))
    return FileSet(**{name: tuple(x) if isinstance(x, list) else x for name, x in stored.items()})


def publish(spark: SparkSession, path: str, old: FileSet, **changes: tuple[str, ...]) -> FileSet:
    """Let ``old`` with ``changes`` take effect; fails if another job has published since ``old`` was read."""
    new = replace(old, version=old.version + 1, **changes)
    storage.publish_text(spark, f"{path.rstrip('/')}/{FOLDER}/{new.version}.json", json.dumps(asdict(new)))
    return new


def new_folder(path: str, kind: str) -> str:
    """A folder for new rows, which no reader looks at until a file set names it."""
    return f"{path.rstrip('/')}/{FOLDER}/{kind}-{uuid.uuid4().hex[:12]}"


def files_of(df: DataFrame) -> list[str]:
    """The files that ``df`` reads."""
    return [unquote(file) for file in df.inputFiles()]


def streamed_names(readings: DataFrame, old: FileSet) -> tuple[str, ...]:
    """Names of all streamed files that a rewrite of ``readings`` replaces, with those replaced before."""
    names = {file.rsplit("/", 1)[-1] for file in files_of(readings) if f"/{FOLDER}/" not in file}
    return tuple(sorted(names.union(old.replaced)))


def read(spark: SparkSession, path: str, schema: StructType, files: FileSet, fmt: str = "parquet") -> DataFrame:
    """The readings that count under ``files``."""
    reader = spark.read.schema(schema).format(fmt)
    if not files.version:
        return reader.load(path)
    replaced = set(files.replaced)
    added = [file for file in files_of(reader.load(path)) if file.rsplit("/", 1)[-1] not in replaced]
    parts = [reader.load(list(files.readings))] if files.readings else []
    parts += [reader.option("basePath", path).load(added)] if added else []
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
