"""Multi-step jobs that validate, write and publish tables."""
