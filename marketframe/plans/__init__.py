"""Schedulable jobs. Each takes table locations, chains several steps and is safe to rerun."""
