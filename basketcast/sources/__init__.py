"""Readers, writers, saved factor models and atomically replaced tables."""
