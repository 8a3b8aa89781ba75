"""Predefined reports over a folder of student records.

Each query takes a Spark session, the folder containing the Parquet source tables, and optional
:class:`termwatch.Settings`. Queries that run a job write its output to a scratch folder; to persist
the output, call the job in :mod:`termwatch.plans` or use the CLI.

Most queries also have a reference SQL definition in the ``sql`` folder; see :mod:`.definitions`.
"""
