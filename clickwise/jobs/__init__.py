"""Batch jobs: each reads its input, runs operators and writes its results under one output directory."""
