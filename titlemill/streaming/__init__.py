"""Streaming jobs that process incoming files incrementally.

Each job takes ``(spark, data_dir, output_dir)``, processes the files added since its last run
with the same ``output_dir``, and returns its output table.
"""
