"""The reporting pipelines: classified actuals, plan lines, the ledger, the four
statements, data-quality reports and the publishing run."""
