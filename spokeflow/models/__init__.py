"""Model training, comparison and inference. Training data stays on the executors."""
