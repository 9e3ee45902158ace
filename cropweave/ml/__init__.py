"""Training, scoring and evaluation of pixel classifiers and the wine quality model."""
