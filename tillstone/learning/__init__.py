"""Machine learning models for segmentation, forecasting, scoring and recommendations."""
