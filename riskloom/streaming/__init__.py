"""Structured Streaming jobs.

Each ``start_*`` function returns the running query, which resumes from its checkpoint when
restarted with the same ``output_dir``. Each ``stream_*`` function processes all available input
and returns the result.
"""
