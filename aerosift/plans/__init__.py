"""End-to-end jobs that chain the operators: the batch build, stored runs and reports."""
