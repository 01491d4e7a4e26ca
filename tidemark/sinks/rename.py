"""Rename files in share folders by a stored plan, without ever losing one.

A name that an older file holds is exchanged in three steps over a third name.  Which steps
are left can be told from the files themselves, so a task that is run again goes on where the
last attempt stopped, and doesn't exchange the names back.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's task functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RENAMED, SWAPPED, TAKEN, ERROR = "renamed", "swapped", "taken", "error"
PLAN = ("root string, path string, product_id bigint, name string, new_name string, "
        "mtime timestamp_ntz, status string")


def move(folder: str, name: str, new_name: str) -> str:
    """Give a file a name that is free; if something has it by now, both stay."""
    old, new = os.path.join(folder, name), os.path.join(folder, new_name)
    if not os.path.lexists(old) and os.path.lexists(new):
        return RENAMED  # by an earlier attempt
    # Where upper and lower case are the same, the file itself answers to the new name.
    if os.path.lexists(new) and not os.path.samestat(os.lstat(old), os.lstat(new)):
        return TAKEN
    os.rename(old, new)
    return RENAMED


def exchange(folder: str, name: str, new_name: str, micros: int) -> str:
    """Exchange the names of a file written at ``micros`` and an older one called ``new_name``."""
    current, wanted = os.path.join(folder, name), os.path.join(folder, new_name)
    between = os.path.join(folder, f".{new_name}.exchange")
    if not os.path.lexists(between):
        if os.stat(wanted).st_mtime_ns // 1000 == micros:
            return SWAPPED  # by an earlier attempt
        os.rename(wanted, between)
    if not os.path.lexists(wanted):
        os.rename(current, wanted)
    os.rename(between, current)
    return SWAPPED


def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        outcomes = []
        for path, name, new_name, mtime, status in zip(*(pdf[c] for c in (
                "path", "name", "new_name", "mtime", "status"))):
            error = None
            try:
                if status == RENAMED:
                    status = move(path, name, new_name)
                elif status == SWAPPED:
                    status = exchange(path, name, new_name, pd.Timestamp(mtime).value // 1000)
            except OSError as failure:
                status, error = ERROR, str(failure)
            outcomes.append((status, error))
        yield pdf[["root", "product_id", "name", "new_name"]].assign(
            status=[s for s, _ in outcomes], error=[e for _, e in outcomes])


def rename_files(plan: DataFrame, work: str, dry_run: bool = True) -> DataFrame:
    """Carry out a plan of renames; one outcome per row, read back from ``work``/outcomes.

    ``plan`` has the columns of ``PLAN``; its status says what is to be done.  It is stored
    before the first rename.  A dry run returns it as it is.  ``work`` must be a new folder.
    """
    spark = plan.sparkSession
    plan.write.parquet(f"{work}/plan")
    fixed = spark.read.schema(PLAN).parquet(f"{work}/plan")
    columns = "root string, product_id bigint, name string, new_name string, status string, error string"
    outcomes = (fixed.selectExpr("root", "product_id", "name", "new_name", "status",
                                 "CAST(NULL AS STRING) AS error") if dry_run
                else fixed.mapInPandas(_run, columns))
    outcomes.write.parquet(f"{work}/outcomes")
    return spark.read.schema(columns).parquet(f"{work}/outcomes")
