"""Table cleaning and measures for the annual statistical return on children in care."""
