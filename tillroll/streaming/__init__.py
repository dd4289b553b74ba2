"""Structured Streaming jobs that incrementally update tables and reports from invoice lines.

Invoices can arrive months late and must still be included, so no job sets a watermark. The stored
result is independent of micro-batch boundaries, input order and restarts.
"""
