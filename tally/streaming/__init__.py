"""Structured Streaming versions of the continuous jobs.

Every job reads its input table as a file stream, keeps its progress in a
checkpoint folder, and writes outputs that a replayed micro-batch overwrites
rather than duplicates. ``run_until_caught_up`` drives a query with the
``availableNow`` trigger, which is how the jobs are run on a schedule.
"""
