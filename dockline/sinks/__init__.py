"""Sinks: the raw archive, the overwritten mart CSV, per-batch mart folders, message sinks."""
