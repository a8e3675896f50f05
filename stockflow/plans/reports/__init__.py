"""Reports on service, revenue, capital and suppliers from the stored ledger."""
