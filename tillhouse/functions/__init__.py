"""Shared column expressions for money, dates, type casting and text."""
