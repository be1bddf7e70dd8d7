"""Demand planning: store calendars, demand factors, the demand plan, and models fitted to actual sales."""
