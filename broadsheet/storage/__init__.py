"""Crash-safe storage for job output and state on a shared file system."""
