"""Incrementally update stored tables as claims arrive.

Claims can arrive months late and must still be counted, so no watermarks are set. State is stored on disk and keyed so
that large providers are spread across all partitions to avoid skew.
"""
