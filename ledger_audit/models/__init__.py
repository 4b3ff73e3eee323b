"""Models that guide the review: tax prediction, cost categorization, vendor segmentation and anomaly detection."""
