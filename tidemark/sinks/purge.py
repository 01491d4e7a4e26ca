"""File purge: delete (or simulate deleting) the files named in a manifest.

The manifest is written before anything is removed, so a retried task
re-reads the same entries; deleting a file that is already gone counts as
``deleted``.  Bytes that aren't
UTF-8 stand as ``\\xNN`` in a manifest, as in a scan; the file is found by what it would be
called there.  Every entry yields one outcome row (``would_delete``, ``deleted``
or ``error`` with the failure text), and all outcomes are written at once as a
table, so a failure is recorded instead of stopping the rest.

The library never removes a file by itself: the caller passes the function
that removes one path (for example ``os.remove``, or one that refuses paths
outside the folders it owns).  Without it the run is a dry run.
"""

from __future__ import annotations

import logging
import os
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas

# Ship this module's task functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger("tidemark.purge")

WOULD_DELETE, DELETED, ERROR = "would_delete", "deleted", "error"


def _not_utf8(folder: str) -> dict[str, str]:
    """Names in a folder that aren't UTF-8, by the text that a scan returns for them."""
    try:
        with os.scandir(os.fsencode(folder)) as entries:
            found = {e.name.decode("utf-8", "backslashreplace"): e.name for e in entries}
    except OSError:
        return {}
    return {text: os.fsdecode(name) for text, name in found.items() if text.encode() != name}


def _delete(remove: Callable[[str], None] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        renamed: dict[str, dict[str, str]] = {}
        for pdf in batches:
            status, error = [], []
            for path, name in zip(pdf["path"], pdf["name"]):
                if remove is None or path is None:
                    status.append(WOULD_DELETE if remove is None else DELETED)
                    error.append(None)
                    continue
                if "\\x" in name and not os.path.lexists(os.path.join(path, name)):
                    if path not in renamed:
                        renamed[path] = _not_utf8(path)
                    name = renamed[path].get(name, name)
                full = os.path.join(path, name)
                try:
                    remove(full)
                    status.append(DELETED)
                    error.append(None)
                except FileNotFoundError:
                    status.append(DELETED)
                    error.append(None)
                except OSError as e:
                    if os.path.lexists(full):
                        status.append(ERROR)
                        error.append(f"{type(e).__name__}: {e}")
                    else:
                        status.append(DELETED)
                        error.append(None)
            yield pd.DataFrame({"root": pdf["root"].to_numpy(), "name": pdf["name"].to_numpy(),
                                "status": status, "error": error})
    return run


def purge_files(spark: SparkSession, manifest: DataFrame, work: str,
                remove: Callable[[str], None] | None = None) -> DataFrame:
    """Remove each manifest entry with ``remove``; return the outcome table at ``work``/outcomes.

    ``manifest``: ``root, name`` and ``path`` (the folder holding the file,
    visible on every executor; defaults to ``root``; NULL if there is none).  ``remove`` is called
    with the file's full path in the tasks and must raise ``OSError`` on
    failure; ``None`` makes a dry run.  ``work`` must be a new folder.
    Entries are processed in parallel tasks; nothing is collected.
    """
    m = manifest.select("root", "name", (F.col("path") if "path" in manifest.columns
                                         else F.col("root")).alias("path")).distinct()
    m.write.parquet(f"{work}/manifest")
    fixed = spark.read.schema("root string, name string, path string").parquet(f"{work}/manifest")
    outcomes = fixed.mapInPandas(_delete(remove),
                                 "root string, name string, status string, error string")
    outcomes.write.parquet(f"{work}/outcomes")
    return spark.read.schema(schemas.PURGE_OUTCOMES).parquet(f"{work}/outcomes")


def purge_summary(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per status; their sum is the number of candidates."""
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("files"))
