"""Structured Streaming jobs that process new files from landing folders.

They are called like the batch jobs. Each call processes the available files, stores its checkpoint under ``output``
and returns the persisted result. The next call with the same ``output`` resumes from that checkpoint.
"""
