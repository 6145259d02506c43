"""Persistent tables that are updated incrementally instead of being rebuilt.

Every step commits to a ``VersionedTable``, so it can be safely interrupted and retried at any point.
"""
