"""Readers and writers: tables, topics, rule databases and the stores that jobs maintain."""
