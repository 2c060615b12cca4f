"""Operators: decoders, newest-row reductions, joins, ordered scans, probes and metrics."""
