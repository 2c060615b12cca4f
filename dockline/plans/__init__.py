"""Batch jobs over the platform's tables.

Each public function takes ``(spark, folder)`` — the session and the folder holding the
tables as ``<name>.parquet`` — plus keyword parameters, and returns the job's result as a
DataFrame. Jobs that must also write (archives, marts, message sinks) do so with the
sinks in ``dockline.sinks`` and return what they wrote.
"""
