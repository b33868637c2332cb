"""End-to-end batch jobs: read the inputs, apply operators, write the outputs."""
