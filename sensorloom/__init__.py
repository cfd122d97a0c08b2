"""Spark-native jobs for wireless sensor telemetry: decode pushes, unpack packed
readings, load a normalised store, consolidate history, report and resample."""
