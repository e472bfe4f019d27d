"""Features, classifiers and evaluation on Spark ML."""
