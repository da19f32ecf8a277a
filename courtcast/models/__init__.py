"""Model training, persistence and scoring. Rows stay on the executors; only sums and coefficients are collected."""
