"""Plans composed from the operators: movements, ledger, reports and checks."""
