"""Analysis of the assistant's traces: tool calls, failures and answer quality.

Spans may be logged twice as exact duplicates or may be missing, so a trace can lack parent spans
or even its root span.
"""
