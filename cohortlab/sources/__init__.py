"""Schemas, readers, profiles and ingestion of the study's raw tables."""
