"""The main jobs, and the pipelines that chain them from raw input data to reports."""
