"""Structured Streaming jobs over the contact feed.

Each job processes all available files and then stops, so it can be scheduled as often as needed.
Rerunning with the same ``output`` resumes from the last checkpoint, including after a crash.
"""
