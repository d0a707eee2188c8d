"""Readers and writers for the weather history and captured message topics."""
