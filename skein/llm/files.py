"""Files other than tables: shared folders and file systems that tasks can open."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from skein.sources.sinks import ensure_checkpoint_dir, new_run_id


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or local path (``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""
    uri = re.sub("^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (fs.LocalFileSystem(), uri)


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors see, below the checkpoint folder."""
    uri = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{new_run_id()}"
    system, path = located(uri)
    system.create_dir(path, recursive=True)
    return uri
