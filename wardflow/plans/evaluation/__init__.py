"""Evaluate radiograph classifiers from their prediction scores."""
