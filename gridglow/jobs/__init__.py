"""Batch jobs that persist their results. Rerunning a job overwrites its previous output."""
