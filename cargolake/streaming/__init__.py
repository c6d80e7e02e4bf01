"""Streaming jobs that update tables from files landing during the day.

Rows can arrive weeks late and must not be dropped, so these jobs do not use watermarks. Without a
watermark, the state store would retain every order indefinitely, so state is persisted in tables
instead. Each job returns its running query, which by default processes the available files and
then stops.
"""
