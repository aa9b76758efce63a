"""Structured Streaming jobs over arriving feed rows, fact rows and landing-folder sightings.

Each job reads a file stream, keeps its state in the checkpoint folder it is
given and writes an exactly-once sink, so a restart resumes without repeating
or losing rows.  Per-key sequence state assumes the stream delivers event time
in order across micro-batches (the daily loads append one day at a time);
rows inside one micro-batch may come in any order.
"""
