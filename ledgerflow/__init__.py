"""Financial reporting on Spark: classify general-ledger lines and plans against a
chart of accounts, build one ledger, and publish its statements."""
