"""Multi-step plans: batch assignment, stored ledgers, dashboards and publishing jobs."""
