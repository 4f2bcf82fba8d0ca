"""Structured Streaming jobs that process incoming dumps and records.

No job sets a watermark, because late records must always be counted. Each job stores its checkpoint
inside its output directory, so the two are moved or deleted together, and resumes after a restart
without losing or duplicating rows.
"""
