"""Working folders and session settings shared by the jobs.

Jobs that write lake tables, staging files, manifests or stream
checkpoints need a folder that every executor can reach.  They take it
from the session's ``spark.checkpoint.dir`` (the shared folder a cluster
names for lineage cuts).  Only a local session without that setting gets a
fresh temporary folder, so tests run without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}
_MADE: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``; when it is unset and the master is
    local, creates a temporary folder, sets it as the checkpoint folder and
    returns it.  A cluster session without the setting is an error, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="lakeshift-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOT[key], "checkpoints"))
    return _LOCAL_ROOT[key]


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of a job (not yet created)."""
    folder = f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(_plain(folder))
    return folder


def _plain(path: str) -> str:
    """A path without scheme and doubled slashes, as catalogs and file systems write it differently."""
    return "/" + "/".join(part for part in path.split(":", 1)[-1].split("/") if part)


def made_here(path: str) -> bool:
    """Whether ``path`` is a run folder that this process has named, or lies in one."""
    parts = _plain(path).split("/")
    return ".." not in parts and any("/".join(parts[:k]) in _MADE for k in range(2, len(parts) + 1))


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has made under ``run_folder``; any other path is an error."""
    if not made_here(path):
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def unique_name(label: str) -> str:
    """A catalog-safe unique name for tables and views made by one run."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))
