"""Analytical reports on the hours view, the warehouse and the tracker's source tables."""
