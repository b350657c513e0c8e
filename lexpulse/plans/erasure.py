"""Source tables without the identity and comments of deleted accounts, stored for further use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lexpulse.operators.erasure import Pseudonyms, deleted_ids, erase_users, erasure_report
from lexpulse.sources.readers import read_table
from lexpulse.sources.store import TableStore, new_version

#: Tables that name users, and their columns that can change.
PERSONAL_COLUMNS = {
    "answer_events": ("user_id",),
    "answer_feedback": ("user_id", "free_text"),
    "workspace_users": ("user_id",),
}


def erase_deleted_users(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Store the three tables that name users after erasure, and report what changed in each column.

    Usage and quality counts stay the same, because every deleted user keeps one pseudonym in all
    tables. The source tables and earlier copies of them are left alone: once readers use the stored
    tables, deleting the rest is up to whoever keeps them.
    """
    source = {name: read_table(spark, data_dir, name) for name in PERSONAL_COLUMNS}
    deleted, pseudonyms = deleted_ids(source["workspace_users"]), Pseudonyms()
    store, version = TableStore(spark, store_root), new_version()
    store.write(
        {
            name: erase_users(df, deleted, pseudonyms, "free_text" if "free_text" in PERSONAL_COLUMNS[name] else None)
            for name, df in source.items()
        },
        version,
    )
    parts = []
    for name, columns in PERSONAL_COLUMNS.items():
        erased = store.read(name, version)
        parts += [erasure_report(name, column, source[name], erased, pseudonyms) for column in columns]
    return reduce(DataFrame.unionByName, parts)
