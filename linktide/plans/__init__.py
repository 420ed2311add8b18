"""Reusable query patterns: staging, salted joins, distributed row numbering and iterative message passing."""
