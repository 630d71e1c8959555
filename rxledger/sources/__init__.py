"""Data sources and sinks. Paths can be any Hadoop-compatible URI."""
