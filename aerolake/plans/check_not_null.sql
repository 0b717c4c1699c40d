-- uses: integrity_checks
SELECT * FROM nn_violations
