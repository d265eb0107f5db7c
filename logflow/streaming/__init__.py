"""Streaming jobs on Structured Streaming: windowed news metrics, hot keywords, blacklist
filtering and exactly-once archives of the feeds."""
