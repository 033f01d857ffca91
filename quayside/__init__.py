"""Ingest delimited files into tables with Spark, with an audit trail for every load."""

from quayside.feeds import Column, Feed, Format
from quayside.operators.loading.single_source import land_source
from quayside.operators.manifests.run import RunFolder, run_manifest
from quayside.runtime.staging import staging_scope
from quayside.runtime.storage import Folder
from quayside.session import build_session
from quayside.sinks.catalog import CatalogWarehouse
from quayside.sinks.tables import FolderWarehouse, StoredTable
from quayside.sources.folder_drop import FolderDrop
from quayside.sources.line_drop import LineDrop

__all__ = [
    "CatalogWarehouse",
    "Column",
    "Feed",
    "Folder",
    "FolderDrop",
    "FolderWarehouse",
    "Format",
    "LineDrop",
    "RunFolder",
    "StoredTable",
    "build_session",
    "land_source",
    "run_manifest",
    "staging_scope",
]
