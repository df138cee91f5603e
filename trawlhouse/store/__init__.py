"""Parquet tables with atomic multi-table commits, and scratch space on the cluster's shared file system."""

from trawlhouse.store.tables import Snapshot, Store, Transaction

__all__ = ["Snapshot", "Store", "Transaction"]
