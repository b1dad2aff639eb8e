"""transitloom: public-transport schedule analytics as Spark DataFrame jobs.

The package turns a static timetable feed (stop times, trips, calendar dates,
stops, stop aliases) and published timetable entries into timetables, vehicle
positions, time-distance diagram tables, feed quality reports and network
statistics. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can push filters into the scans,
prune columns and choose join strategies.
"""

__version__ = "0.1.0"
