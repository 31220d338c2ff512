"""The layers on Structured Streaming: lines and change events processed as they land.

Every query here keeps its progress in a checkpoint location, so a stopped query restarts
where it left off without losing or repeating input.
"""
