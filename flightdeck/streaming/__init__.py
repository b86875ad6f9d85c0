"""Structured Streaming versions of the reports, for files that keep arriving.

Each job reads a folder as a stream of files, keeps its progress (and any
running totals) in a checkpoint folder, and can be stopped and restarted
from that checkpoint with no input lost or counted twice.
"""
