"""Ingestion of landed fetches into the five collected tables: crawl planning, discovery, details and health checks.

Timestamps always come from the fetches, never from the system clock, so rerunning a step produces the same rows.
"""
