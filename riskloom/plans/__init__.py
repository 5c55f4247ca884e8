"""Batch jobs.

A job takes a session and the locations of its input and returns its main result. Jobs that also
write something accept ``output_dir``; see :mod:`riskloom.sources.runs` for the layout.

Beside a job module, ``<module>_sql`` restates its results in DuckDB's SQL. The tests hold the jobs
to these statements; the jobs never use them.
"""
