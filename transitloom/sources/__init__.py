"""Readers and writers: the timetable feed and timetable documents."""

from transitloom.sources.feed import FEED_COLUMNS, Feed, read_feed, read_table
from transitloom.sources.documents import (
    TIMETABLE_ENTRY_SCHEMA,
    read_timetable_documents,
    write_timetable_documents,
)

__all__ = [
    "FEED_COLUMNS",
    "Feed",
    "read_feed",
    "read_table",
    "TIMETABLE_ENTRY_SCHEMA",
    "read_timetable_documents",
    "write_timetable_documents",
]
