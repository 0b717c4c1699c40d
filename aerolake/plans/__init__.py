"""The jobs: model building, scoping, reports, audits and validation."""
