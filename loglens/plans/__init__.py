"""Queries and jobs: each function takes the session and a table folder.

``access_logs``, ``behavior``, ``dimensions``, ``feed`` and ``legacy`` hold
the queries over the access log, the behaviour topic, the region list and map
features, the dashboard topic and legacy-encoded files. ``report_job``,
``merge`` and ``quarantine`` are jobs that write tables; the streaming jobs are
in ``loglens.streaming``. ``access_sql`` and ``behavior_sql`` state the
results of many queries as DuckDB SQL for the test suite.
"""
