"""Game catalog pipeline: load landed pages into append-only raw tables, then build typed tables and ranked reports."""
