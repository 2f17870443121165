"""DataFrame-to-DataFrame steps: lookups, reports, numbering, repairs, requests, versions."""
