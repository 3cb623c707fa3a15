"""Audit event analysis: monitored risks, logins and staff activity."""
