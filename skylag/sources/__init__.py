"""Readers and writers: the flight table, the delivered feed, stored summaries."""
