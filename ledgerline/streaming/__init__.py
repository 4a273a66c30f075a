"""Structured Streaming jobs.  They reuse the batch operators inside
``foreachBatch`` and keep their progress in checkpoint folders, so a restart
neither loses nor repeats input."""
