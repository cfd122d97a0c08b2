"""Scalar column expressions; see ``sensorloom.functions.columns``."""
