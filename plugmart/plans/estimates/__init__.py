"""Approximate aggregations using bounded-size sketches, for when an exact result would shuffle every value."""
