"""Multi-step batch pipelines that read, compute and write."""
