"""Spark jobs for a membership business: migration, reports, booking, audit, access and recovery."""

__version__ = "0.1.0"
