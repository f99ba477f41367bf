"""Column expressions shared by the jobs: time, hashing, text and JSON helpers."""
