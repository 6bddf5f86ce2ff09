"""Distributed training, tuning, calibration and explanation of tree models."""
