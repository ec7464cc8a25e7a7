"""End-to-end batch jobs that take DataFrames and output paths and orchestrate the operators."""
