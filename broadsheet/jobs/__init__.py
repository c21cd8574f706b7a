"""Batch jobs that write messages, tables, reports and dashboard documents to storage."""
