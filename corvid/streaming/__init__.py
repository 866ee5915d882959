"""The analyses kept current while their input arrives.

Inputs arrive as Parquet files in a folder; Structured Streaming reads new
files in micro-batches, keeps running aggregates in its state store, and
records progress in a checkpoint folder, so a stopped query resumes where it
left off without losing or double counting a file.  Results are either
appended through Spark's exactly-once file sink or upserted into a keyed
snapshot table after every micro-batch (``corvid.sources.snapshots``)."""
