"""Structured Streaming jobs over the sales feed.

Every job takes a streaming DataFrame of feed records (see
:func:`tillroll.sources.feed.read_sales_stream`), an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``.  Sinks are idempotent per
``batch_id``: a replayed micro-batch finds its output already complete and writes
nothing, so a restart from the checkpoint neither loses nor repeats rows.
"""
