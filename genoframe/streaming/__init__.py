"""Incremental, restartable loading of alignment chunks."""
