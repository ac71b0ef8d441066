"""Models trained on sales data: segmentation, forecasting, propensity, recommendations and anomaly detection."""
