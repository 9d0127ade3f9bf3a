"""End-to-end jobs: each reads its inputs, runs a chain of operators and writes the results."""
