"""Ready-made jobs: each takes a SparkSession and the folder holding the project tables."""
