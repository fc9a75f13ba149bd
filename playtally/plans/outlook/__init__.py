"""Forecasting and modelling jobs, and their reference SQL."""
