"""Find superseded output so that its owner can expire it."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from quotemill.sources.files import COMMITS_DIR, CommitLog, Folder
from quotemill.sources.outputs import SUPERSEDED_DIR
from quotemill.sources.warehouse import CATALOG_REFERENCED

# Glob patterns for the data folders of incremental tables and the warehouse.
_DATA_DIR_PATTERNS = ("data/*/period=*", "loads/*")


def find_superseded_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List the folders under ``output_dir`` that no table or catalog entry still references.

    Call this only while no job is running or awaiting a restart; otherwise its uncommitted output
    would be listed too.
    """
    return sorted(_walk_superseded_folders(spark, Folder(spark, output_dir)))


def _walk_superseded_folders(spark: SparkSession, folder: Folder) -> Iterator[str]:
    if folder.exists(COMMITS_DIR):
        yield from _find_unreferenced_folders(folder)
        return
    for name in folder.subfolders():
        if name == SUPERSEDED_DIR:
            yield f"{folder.path}/{name}"
        else:
            yield from _walk_superseded_folders(
                spark, Folder(spark, f"{folder.path}/{name}")
            )


def _find_unreferenced_folders(table_folder: Folder) -> Iterator[str]:
    entry = CommitLog(table_folder).latest()
    committed_folders = [
        *entry.get("folders", {}).values(),
        entry.get(CATALOG_REFERENCED, []),
    ]
    referenced_paths = [f"{name}/" for names in committed_folders for name in names]
    for pattern in _DATA_DIR_PATTERNS:
        for data_dir in table_folder.matching(pattern):
            if not any(path.startswith(f"{data_dir}/") for path in referenced_paths):
                yield f"{table_folder.path}/{data_dir}"
