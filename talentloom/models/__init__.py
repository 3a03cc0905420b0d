"""Training, persistence, scoring and inspection of cross-validated MLlib classifiers."""
