"""Structured Streaming jobs. All resume from a checkpoint without data loss or double counting.

*History* jobs use Spark's own state and emit each result once, when a clock marks it as final.
*Current-state* jobs merge each micro-batch directly into the stored table.
"""
