"""Read input data and write results atomically, so an interrupted job never leaves partial output."""
