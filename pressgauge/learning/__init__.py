"""Machine learning models trained on the stored articles."""
