"""Statistical models and scores fitted to the feeds, as opposed to plain aggregations."""
