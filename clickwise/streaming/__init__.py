"""Structured Streaming jobs. Each stores its table and checkpoint in one directory and resumes from it on restart."""
