"""Model scoring, training and storage."""
