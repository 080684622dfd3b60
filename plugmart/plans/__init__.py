"""Warehouse batch jobs, organized by subject area.

In each package, the modules define DataFrame transformations, and ``jobs`` runs them on a directory of input
tables. Each ``.sql`` file is an independent reference implementation of a job in DuckDB SQL, used by the tests.
"""
