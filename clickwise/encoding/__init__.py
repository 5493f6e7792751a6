"""Spark ML stages that encode categorical and numeric columns as neural network inputs."""
