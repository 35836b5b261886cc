"""Models trained on the archive. Each model is saved after training and loaded for scoring."""
