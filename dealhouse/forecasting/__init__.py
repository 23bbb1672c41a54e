"""Daily time series of won deal value and their forecasts, scaling from one series to millions."""
