"""Models for imputing missing catalog values and detecting anomalies."""
