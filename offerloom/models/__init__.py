"""ML models for job code classification from text, salary prediction, demand forecasting and offer clustering."""
