"""Data quality reports on input records that a load would reject, drop, duplicate or parse incorrectly."""
