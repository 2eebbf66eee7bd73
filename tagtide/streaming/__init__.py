"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder for its checkpoint and output. Restarting a job
with the same folder resumes it without data loss or duplicates. ``every`` is the trigger interval;
with ``None`` the job processes all available data and stops. No job has a watermark by default, so
late rows are not dropped.
"""
