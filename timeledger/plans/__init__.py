"""End-to-end jobs: ingest flows, reconciliation and ready-to-run reports."""
