"""Transformations from raw flight, weather and airport data to the model training table."""
