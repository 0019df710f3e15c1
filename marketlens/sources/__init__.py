"""Sources and sinks: landed raw objects in, lake layers and exports out."""

from marketlens.sources.landed import (LANDED_TABLES, read_landed, read_landed_tables,
                                       read_object_files)

__all__ = [
    "LANDED_TABLES", "read_landed", "read_landed_tables",
    "read_object_files",
    
]
