"""Full, differential and log backups of table rows, and point-in-time restores.

A backup at time T includes only changes made strictly before T. All times are UTC.
"""
