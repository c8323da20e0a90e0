"""Publishing targets (folder, catalog, JDBC). Every write replaces its table."""

from ledgerflow.sinks.targets import CatalogTarget, FolderTarget, JdbcTarget, Target, replace_table

__all__ = ["CatalogTarget", "FolderTarget", "JdbcTarget", "Target", "replace_table"]
