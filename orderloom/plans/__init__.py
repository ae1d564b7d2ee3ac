"""Runnable jobs: each takes a session and paths, reads its inputs and returns its result.

Jobs that can be expressed in SQL have a matching ``<JOB>_SQL`` constant. It is a reference query in
DuckDB's dialect, not optimized for scale, that the tests compare the job's output against.
"""
