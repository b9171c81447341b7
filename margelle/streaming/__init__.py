"""Structured Streaming jobs that process export files as they arrive.

Every job reads a folder of export files as a file stream with a declared
schema and keeps its progress in a checkpoint folder, so a stopped job
resumes exactly where it was: append outputs go through Spark's file sink,
whose commit log makes each micro-batch visible once; table outputs are
rewritten by idempotent merges.
"""
