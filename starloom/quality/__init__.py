"""Data quality: pass/fail checks, profiling, cleansing audits and quarantine of invalid records."""
