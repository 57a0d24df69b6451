"""Structured Streaming pipelines: reports, evidence ingest, review state
and capture kept current as rows and files arrive.

Each keeps its progress in a checkpoint folder, so a restarted query resumes
where it stopped, and each batch's writes are idempotent, so a batch that is
replayed after a failure leaves the same result.
"""
