"""Structured Streaming jobs that incrementally update tables from hour entries and tasks.

Entries can arrive months late and must not be dropped, so no job uses a watermark. Each job takes
a streaming DataFrame and a target folder, and returns the running query. When restarted on the
same folder, it resumes from its checkpoint.
"""
