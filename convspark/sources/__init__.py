"""Readers and writers for click tables, submissions and text exports."""
