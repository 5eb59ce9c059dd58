"""Runnable jobs.

A job is a function of a session and the folder that holds the shop's tables. Jobs that store
something also take a ``work_dir``: pass the same one again to resume, or leave it out to get a
fresh folder under the session's shared checkpoint folder.

Each ``*_sql`` module states in plain DuckDB SQL what the jobs beside it return. The tests
compare the two.
"""
