"""Models for price prediction, property type classification, segmentation and sales forecasting."""
