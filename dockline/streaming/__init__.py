"""Structured Streaming jobs: archive, decode, newest-per-station, marts, enrichment.

Each ``start_*`` function takes a streaming DataFrame in the bus layout (see
``dockline.sources.bus``), output and checkpoint paths, and an optional trigger, and
returns the started ``StreamingQuery``. Checkpoints make every job resumable: a restart
continues after the last committed micro-batch, without loss or repetition.
"""
