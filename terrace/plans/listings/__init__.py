"""Shelter listings: load nested records into raw and cleaned snapshots, a serving table and a dashboard."""
