"""Seat reservations and session scheduling."""
