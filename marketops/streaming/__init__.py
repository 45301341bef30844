"""Structured Streaming jobs over the operational exports and the bar table.

Every job reads a file source (a landing folder, or one table file) in
arrival order and writes through ``foreachBatch`` into folders named by the
micro-batch id.  Spark records a batch's input offsets in the checkpoint
before running it, so a batch replayed after a stop reads the same rows and
overwrites its own folder: a restart neither loses nor doubles a row.
"""
