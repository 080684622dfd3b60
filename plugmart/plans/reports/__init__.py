"""Analytical reports for the warehouse. Each aggregates row counts before ranking or comparing."""
