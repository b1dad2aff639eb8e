"""DataFrame -> DataFrame operators over the feed and the timetable entries."""
