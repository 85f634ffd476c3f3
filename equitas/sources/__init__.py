"""Readers of the raw feeds and stored responses, and writers of result tables."""
