"""Structured Streaming jobs that incrementally process a table's new files.

Each call processes the files added since the last call with the same `output_dir`, then returns the
stored result. No job uses a watermark, so sales are never dropped for arriving late.
"""
