"""Readers with declared schemas, validating loaders and run-keyed sinks."""
