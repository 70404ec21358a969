"""Storage for jobs: the shared scratch directory, lossless exports and atomic Parquet tables."""
