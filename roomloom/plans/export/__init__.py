"""Export pipeline: staging records, their output files and the target table."""
