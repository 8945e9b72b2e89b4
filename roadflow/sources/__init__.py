"""Readers and writers for the traffic tables and their interchange formats."""
