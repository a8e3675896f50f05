WITH RECURSIVE ${backtested_ledger}
SELECT * FROM backtested_ledger
