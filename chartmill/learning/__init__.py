"""MLlib models trained on chart and catalog data."""
