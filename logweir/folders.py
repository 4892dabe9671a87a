"""Folder operations on any Spark-supported file system, using the Hadoop FileSystem API."""

import copy
import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Archive folder for superseded files from earlier runs. Readers skip it; its owner may purge it.
RETIRED_MARKER = "_retired"


def sanitize_name(name: str) -> str:
    """Return ``name`` if it is a valid folder and topic name, else a slug with a hash suffix."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,149}", name):
        return name
    slug = re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_")[:100]
    return f"{slug or 'name'}-{digest(name)}"


def digest(text: str) -> str:
    """Return the first 12 hex digits of the SHA-256 hash of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()[:12]


class Folder:
    """A Hadoop path with the file operations needed to commit output.

    Like Spark's streaming checkpoints, commits require a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._location().getFileSystem(spark._jsc.hadoopConfiguration())
        # Paths committed through this instance or any Folder derived from it.
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._files.exists(self._location())

    def is_file(self) -> bool:
        return self._files.isFile(self._location())

    def create(self) -> None:
        self._files.mkdirs(self._location())

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._location()) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def partitions(self, column: str) -> list[int]:
        """Return the integer values of the ``column=value`` partitions, in ascending order."""
        name_parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for name, _, value in name_parts if name == column)

    def move_to(self, target: "Folder") -> None:
        """Rename this newly written path to ``target``, which must not exist yet."""
        self._rename(target)
        target._made.add(target.path)

    def retire(self, archive_folder: "Folder") -> None:
        """Delete or archive this superseded path.

        It is deleted only if this run created it. Anything older is moved to ``archive_folder``,
        where cleanup is left to the owner's retention policy.
        """
        if self.path in self._made:
            self._files.delete(self._location(), True)
            descendants = [
                path for path in list(self._made) if path.startswith(f"{self.path}/")
            ]
            self._made -= {self.path, *descendants}
        else:
            self._rename(
                archive_folder / f"{self.path.rpartition('/')[2]}.{uuid.uuid4().hex}"
            )

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique staging subpath that readers ignore, and delete it on exit."""
        staging_path = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._files.delete(staging_path._location(), True)

    def read_text(self) -> str:
        stream = self._files.open(self._location())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> str:
        """Create the small file ``name`` if it does not exist, and return its contents."""
        target = self / name
        if target.exists():
            return target.read_text()
        with self.staging() as staging_path:
            stream = self._files.create(staging_path._location())
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            staging_path.move_to(target)
        return text

    def _rename(self, target: "Folder") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location().getParent())
        if not self._files.rename(self._location(), target._location()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _location(self) -> JavaObject:
        return self._path_class(self.path)


class BatchJournal:
    """Stores a small JSON value per batch. Retains the last two, which is enough for a retry."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest recorded batch ID (less than ``before``, if given), or None."""
        batch_ids = self._folder.partitions("batch")
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def read(self, batch_id: int):
        return json.loads((self._folder / f"batch={batch_id}").read_text())

    def record(self, batch_id: int, value: object) -> None:
        """Write the batch's value unless it is already recorded, then prune old entries."""
        self._folder.write_once(f"batch={batch_id}", json.dumps(value))
        for expired_id in self._folder.partitions("batch")[:-2]:
            (self._folder / f"batch={expired_id}").retire(self._folder / RETIRED_MARKER)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder ``spark.checkpoint.dir``, which every executor can reach.

    A session that runs on one machine need not set it: it then gets the folder that
    ``LOGWEIR_LOCAL_DIR`` names, or else its warehouse.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.partition("[")[0] == "local":
        path = os.environ.get("LOGWEIR_LOCAL_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not path:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, path)


def new_shared_folder(spark: SparkSession) -> Folder:
    """Return a unique path under :func:`get_shared_folder`."""
    return get_shared_folder(spark) / f"logweir-{uuid.uuid4().hex}"
