"""Structured Streaming jobs for incoming order files and order updates.

Updates can arrive days late and must not be dropped, so no job uses a watermark. Each job stores
its checkpoint next to its output and resumes from it with exactly-once semantics.
"""
