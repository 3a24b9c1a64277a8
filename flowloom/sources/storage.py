"""File operations for any Hadoop-compatible file system, and scratch directories on shared storage."""

from __future__ import annotations

import itertools
import re
import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

# Called with the path of a file or directory that is no longer needed at its current location.
CleanupCallback = Callable[[str], None]


class FileEntry(NamedTuple):
    """A file or directory returned by a listing."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry."""
        return self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for tasks that stream a file directly."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", quote(path, ":/@")))


def list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Recursively list the ``uri`` of every non-hidden file matched by the globs, including empty files.

    Uses Spark's parallel file listing, and the paths never pass through Python.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toList()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return uris_df.select(regexp_replace("value", r"\A(\w+):///", "$1:/").alias("uri"))


class Storage:
    """Lists, moves and writes small files. Never overwrites, and only deletes paths this instance created."""

    def __init__(self, spark: SparkSession):
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._made: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the normalized, fully qualified path, in the same form that listings use."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.getContentSummary(hadoop_path).getLength()

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        hadoop_fs, hadoop_path = self._locate(pattern)
        return bool(hadoop_fs.globStatus(hadoop_path))

    def children(self, folder: str) -> list[FileEntry]:
        """List a directory's non-hidden entries sorted by name, or return an empty list if it does not exist."""
        hadoop_fs, hadoop_path = self._locate(folder)
        entries = (
            _to_file_entries(hadoop_fs.listStatus(hadoop_path))
            if hadoop_fs.exists(hadoop_path)
            else []
        )
        return [entry for entry in entries if not entry.is_hidden]

    def read_text(self, path: str) -> str:
        hadoop_fs, hadoop_path = self._locate(path)
        stream = hadoop_fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        hadoop_fs, hadoop_path = self._locate(temp_path)
        stream = hadoop_fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
        self._made.add(self.qualify(path))

    def move(self, source: str, target: str) -> None:
        """Rename a path within one file system, creating the target's parent directory if needed."""
        hadoop_fs, target_path = self._locate(target)
        if hadoop_fs.exists(target_path):
            raise FileExistsError(target)
        hadoop_fs.mkdirs(target_path.getParent())
        if not hadoop_fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")
        if self._made and (qualified_source := self.qualify(source)) in self._made:
            self._made.remove(qualified_source)
            self._made.add(self.qualify(target))

    def new_attempt(self, folder: str) -> int:
        """Allocate an attempt ID whose hidden :func:`task_attempt_path` under ``folder`` is not in use."""
        attempt_id = secrets.randbits(31)
        if self.exists(task_attempt_path(folder, attempt_id)):
            return self.new_attempt(folder)
        self._made.add(self.qualify(task_attempt_path(folder, attempt_id)))
        return attempt_id

    def commit_attempt(self, folder: str, attempt_id: int) -> None:
        """Move the contents of the attempt's subdirectories into ``folder``. A retry moves any remaining files.

        This is the same job commit that ends a standard Spark write.
        """
        hadoop = self._jvm.org.apache.hadoop
        conf = hadoop.conf.Configuration(self._conf)
        conf.set("mapreduce.job.application.attempt.id", str(attempt_id))
        for name, value in {
            "algorithm.version": "1",
            "marksuccessfuljobs": "false",
            "cleanup.skipped": "true",
        }.items():
            conf.set(f"mapreduce.fileoutputcommitter.{name}", value)
        job_context = hadoop.mapreduce.task.JobContextImpl(
            conf, hadoop.mapreduce.JobID()
        )
        hadoop.mapreduce.lib.output.FileOutputCommitter(
            self._path(folder), job_context
        ).commitJob(job_context)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique directory path under ``parent``. The directory is created on first write."""
        folder = self.qualify(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made.add(folder)
        return folder

    def made(self, path: str) -> bool:
        """Return whether this instance created the path or one of its parent directories."""
        parts = self.qualify(path).split("/")
        return any(
            "/".join(parts[:depth]) in self._made for depth in range(1, len(parts) + 1)
        )

    def remove(self, path: str) -> None:
        """Delete a file or directory created by this instance. Raises ``PermissionError`` for any other path."""
        hadoop_fs, hadoop_path = self._locate_own(path)
        hadoop_fs.delete(hadoop_path, True)
        self._made.discard(self.qualify(path))

    def remove_at_exit(self, folder: str) -> None:
        """Mark a directory created by this instance for deletion when the Spark process exits."""
        hadoop_fs, hadoop_path = self._locate_own(folder)
        hadoop_fs.mkdirs(hadoop_path)
        hadoop_fs.deleteOnExit(hadoop_path)

    def _locate_own(self, path: str):
        if not self.made(path):
            raise PermissionError(
                f"{path} was not created by this run, so it is not deleted"
            )
        return self._locate(path)


def task_attempt_path(folder: str, attempt_id: int) -> str:
    """Return the path where Hadoop's file committer expects an attempt's completed output for ``folder``."""
    return f"{folder}/_temporary/{attempt_id}"


def _to_file_entries(statuses) -> list[FileEntry]:
    if statuses is None:
        return []
    status_iter = (statuses[index] for index in range(len(statuses)))
    return sorted(
        FileEntry(status.getPath().toString(), status.getLen())
        for status in status_iter
    )


def make_archiver(spark: SparkSession, archive_dir: str) -> CleanupCallback:
    """Return a callback that moves a path to ``<archive_dir>/<parent directory name>/<base name>``.

    Keeping the parent directory name avoids collisions between files from different sensors. If the
    target already exists, a numeric suffix is appended.
    """
    storage = Storage(spark)

    def move_to_archive(path: str) -> None:
        target = "/".join([archive_dir, *path.split("/")[-2:]])
        candidates = itertools.chain(
            [target], (f"{target}.{suffix}" for suffix in itertools.count(1))
        )
        storage.move(
            path,
            next(
                candidate for candidate in candidates if not storage.exists(candidate)
            ),
        )

    return move_to_archive


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    It may only be unset in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowloom-"))
    return sc.getCheckpointDir()


_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a new scratch directory on shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits or, outside a scope, when Spark exits.
    """
    storage = Storage(spark)
    folder = storage.new_folder(get_shared_dir(spark), name)
    exit_stack = _cleanup_stack.get()
    if exit_stack is None:
        storage.remove_at_exit(folder)
    else:
        exit_stack.callback(storage.remove, folder)
    return f"{folder}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames backed by them become unreadable."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
