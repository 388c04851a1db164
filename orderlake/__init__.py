"""orderlake: Spark jobs for a marketplace's order data, from raw exports and the broker feed to KPIs and data-quality reports."""
