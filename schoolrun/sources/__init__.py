"""Readers for the incident topic, export files and the stored input tables."""
