"""Models trained on sales: clustering, return risk, churn, value, forecasts and recommendations."""
