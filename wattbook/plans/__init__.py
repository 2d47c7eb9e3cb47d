"""Runnable jobs: each opens a ledger location and runs one operator with the
reporting parameters a monthly run uses."""
