"""Reading raw inputs with fixed schemas and publishing stored tables."""

from lexpulse.sources.readers import RawTables, load_raw, read_table
from lexpulse.sources.schemas import RAW_EVENTS, RAW_FEEDBACK, RAW_USERS, RAW_WORKSPACES

__all__ = [
    "RawTables",
    "load_raw",
    "read_table",
    "RAW_EVENTS",
    "RAW_FEEDBACK",
    "RAW_USERS",
    "RAW_WORKSPACES",
]
