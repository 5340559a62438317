"""Memory of Python workers, which Spark keeps and gives to later tasks."""

from __future__ import annotations

import pyarrow as pa


def release_memory() -> None:
    """Return memory that this worker freed but still holds to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
