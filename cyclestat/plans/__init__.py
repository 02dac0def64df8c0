"""End-to-end jobs over a landing folder: reports, imports and audits."""
