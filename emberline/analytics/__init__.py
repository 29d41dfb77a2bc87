"""Analyses of the raw incident table that go beyond the standard reports."""
