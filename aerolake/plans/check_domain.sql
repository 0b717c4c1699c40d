-- uses: integrity_checks
SELECT * FROM domain_violations
