"""Sales forecasting models. Each is trained only on data available at its cut-off date."""
