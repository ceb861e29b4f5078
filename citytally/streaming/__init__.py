"""Structured Streaming jobs that incrementally update reports as files arrive.

Each job stores its checkpoint and tables in one folder. When restarted on that folder, it
resumes from the checkpoint with exactly-once semantics.
"""
