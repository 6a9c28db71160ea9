"""Prediction and segmentation models, trained and scored on the cluster."""
