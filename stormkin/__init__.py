"""Stormkin: find airports, or any other entities, with similar delay patterns over time."""

__version__ = "0.1.0"
