"""Structured Streaming jobs that update tables incrementally.

Every job takes a stream of broker records, an output path, a checkpoint path and a mode, and
returns the running query. No job drops late records: event time comes only from the producer's
clock, which may lag by days or run ahead, so a watermark on it would lose data.
"""
