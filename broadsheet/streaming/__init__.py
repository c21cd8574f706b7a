"""Structured Streaming jobs that process incoming polls and the two news topics."""
