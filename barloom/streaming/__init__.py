"""Structured Streaming jobs over live ticks, order notices and bar pages.

Each job has two entry points. ``start_*`` takes a streaming DataFrame from any source and returns the running
query. ``stream_*`` runs the same query on a landed feed and returns the stored output.

Both take ``every``, the trigger interval. With a value such as ``"10 seconds"``, the job runs until it is stopped.
Without one, it processes all available files, ``files_per_batch`` at a time, and terminates.

No job uses a watermark, because arbitrarily late rows must be processed. Job state lives in the output tables.
"""
