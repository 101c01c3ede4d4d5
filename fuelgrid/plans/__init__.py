"""The fuel-market model: extract, model, analytics and quality jobs."""
