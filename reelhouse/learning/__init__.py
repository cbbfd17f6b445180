"""Models for risk scoring, forecasting, segmentation, recommendations and anomaly detection."""
