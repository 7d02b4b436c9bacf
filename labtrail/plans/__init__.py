"""Jobs: runnable units that read the raw tables, build, write and return a table."""
