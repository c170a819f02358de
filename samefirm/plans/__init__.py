"""Jobs: functions of a session and a source folder that combine operators into a result.

Each topic's package holds its jobs and, beside them, plain DuckDB statements of what they return.
"""
