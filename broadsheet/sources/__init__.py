"""Readers and decoders for polls, broker messages, archives and snapshots."""
