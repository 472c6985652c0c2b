"""Path utilities for markers and other small files on any Hadoop-compatible file system."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def require_unused(self) -> None:
        """Fail fast if the output path already exists."""
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self.path}")

    def claim(self, inputs: str) -> None:
        """Record the ``inputs`` of this output directory, and fail if resuming with different inputs."""
        inputs_file = self / "_inputs"
        if not inputs_file.exists():
            inputs_file.publish_text(inputs)
        elif inputs_file.read_text() != inputs:
            raise ValueError(
                f"{self.path} holds a run over other inputs: {inputs_file.read_text()}"
            )

    def is_finished(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker."""
        return (self / SUCCESS_MARKER).exists()

    def latest_attempt(self) -> SharedPath:
        """Return the completed attempt's directory, or the next unused path if there is none.

        An interrupted run leaves partial output, which is ignored but not deleted:
        retries write to ``name.2``, then ``name.3``, and so on.
        """
        retries = (
            SharedPath(self._spark, f"{self.path}.{n}") for n in itertools.count(2)
        )
        attempts = itertools.chain([self], retries)
        return next(
            path for path in attempts if path.is_finished() or not path.exists()
        )

    def child_names(self) -> list[str]:
        """Return the sorted names in this directory, excluding hidden entries that Spark's readers skip."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def literal_child(self, name: str) -> str:
        """Return a child path, escaping ``name`` so Spark's readers do not treat it as a glob pattern."""
        return (self / re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)).path

    def temporary_child(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._system.deleteOnExit(child._location)
        return child

    @contextmanager
    def transient_child(self, prefix: str) -> Iterator[SharedPath]:
        """Create a uniquely named subdirectory that is deleted when the block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(child._location, True)

    def _new_child(self, prefix: str) -> SharedPath:
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(child._location)
        return child

    def read_text(self) -> str:
        with closing(self._system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file; fail if it already exists."""
        with closing(self._system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Atomically write ``text`` to a new file; fail if it already exists."""
        parent_dir, _ = self.path.rsplit("/", 1)
        temp_file = SharedPath(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")
