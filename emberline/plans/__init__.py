"""The warehouse's batch jobs: load, transform, validate, audit and report."""
