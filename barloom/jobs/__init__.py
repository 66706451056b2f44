"""End-to-end batch jobs that take input DataFrames and write results to an output folder."""
