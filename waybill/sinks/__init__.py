"""File-based table sinks: snapshot, partitioned, date-folder and versioned tables.

The first three are plain files that any tool can read, and assume a single writer. Versioned tables
are read through their commit log and support concurrent writers. Apart from what Spark's overwrite
mode replaces, only files written by the current process are ever deleted.
"""
