"""streamfold: batch and streaming jobs over keyed message logs, written with Spark DataFrames.

The library reads message-log records (``key, value, topic, partition, offset, timestamp``),
decodes and validates their JSON payloads, folds action logs into state tables, moderates chat
messages against the state in force when each one arrived, turns database change events into
current tables and summarizes scraped pipeline metrics.
"""

from streamfold.session import prepare, scratch_dir

__all__ = ["prepare", "scratch_dir"]
