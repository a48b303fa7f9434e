"""Readers and writers: stored tables, listing snapshots, the message log and the post table."""
