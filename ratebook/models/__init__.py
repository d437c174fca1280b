"""Statistical models over billing history. Features are built with DataFrames and models are fitted with Spark MLlib."""
