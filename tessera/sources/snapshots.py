"""Parquet snapshots that are replaced whole and never left half-written.

Each write goes to a fresh version folder under the snapshot root; only after
Spark has committed it (``_SUCCESS`` present) does the catalog table switch to
it.  A job stopped mid-write therefore leaves the previous complete snapshot in
place, and a rerun simply writes a new version.  Read snapshots through their
table: earlier versions stay on disk until their owner removes them.  Transient file-system errors
are retried a bounded number of times; anything else fails at once.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

# Fragments of error messages that mark a retryable file-system failure.
TRANSIENT_ERRORS = (
    "SafeModeException", "Connection refused", "Connection reset", "timed out",
    "TimeoutException", "SocketTimeout", "RetriableException", "Too many open files",
)


def _is_transient(err: Exception) -> bool:
    text = f"{type(err).__name__}: {err}"
    return any(t in text for t in TRANSIENT_ERRORS)


def write_parquet(df: DataFrame, path: str, *, files: int | None = None, max_attempts: int = 3,
                  backoff_seconds: float = 2.0, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write ``df`` to the new folder ``path``; optionally with at most ``files`` files."""
    out = df.coalesce(files) if files else df
    for attempt in range(1, max_attempts + 1):
        try:
            writer = out.write.mode(mode)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            return path
        except (PySparkException, OSError) as err:
            if attempt == max_attempts or not _is_transient(err):
                raise
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
    return path


def write_snapshot(df: DataFrame, root: str, **kwargs) -> str:
    """Write a new complete version under ``root`` and return its folder."""
    version = posixpath.join(root, f"version={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")
    # The folder is new, so a retry replaces only what the failed attempt left.
    return write_parquet(df, version, mode="overwrite", **kwargs)
