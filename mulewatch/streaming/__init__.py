"""Structured Streaming jobs that update tables incrementally as transfers arrive.

Transfers can arrive weeks late and must still be processed, so no job uses a watermark. Each job stores its checkpoint
and tables in one directory. Restarting on that directory resumes the job without losing or duplicating rows.
"""
