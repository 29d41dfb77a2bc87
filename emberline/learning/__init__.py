"""Machine learning models trained on historical incidents."""
