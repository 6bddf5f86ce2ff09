"""Structured Streaming jobs. Each checkpoints its progress in a workspace and resumes from it on restart."""
