"""Fieldhouse syncs robotics tournament data from polled JSON feeds into relational tables."""

__version__ = "0.1.0"
