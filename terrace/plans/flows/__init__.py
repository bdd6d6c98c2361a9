"""Trips between zones: origin-destination matrices and derived transport planning metrics."""
