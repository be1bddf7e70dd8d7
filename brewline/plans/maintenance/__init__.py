"""Espresso machine maintenance: faults, service needs and repair orders.

The fault log can contain exact duplicate rows, so queries count each ``event_id`` once. Ids, codes and
locations use exact matching. The as-of time is always a parameter and is never read from the system clock.
"""
