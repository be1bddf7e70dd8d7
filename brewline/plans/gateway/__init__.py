"""Model gateway request log processing: usage, budgets, PII handling and the access policy.

Retried requests appear in the log as exact duplicate rows.
"""
