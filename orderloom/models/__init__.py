"""MLlib demand and churn models, and evaluation of their accuracy."""
