"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

Each job stores its checkpoint and table in the same output directory. The table records its last
committed batch, so a batch that Spark replays after a restart is not applied twice. No job uses a
watermark, because rows may arrive a month late and must still be processed.
"""
