"""Invoices, statements and dues."""
