"""The command-line reporting run publishes six tables and prints their counts."""

from __future__ import annotations

import os

from ledgerflow.__main__ import main


def test_command_line_run(spark, small, scratch, capsys):
    target = os.path.join(scratch, "reporting")
    main(["--landed", small, "--target", target])
    first = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(first) == {"accounts", "ledger", "profit_and_loss", "cash_flow", "cumulative_debt", "balance_sheet"}
    main(["--landed", small, "--target", target])
    second = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert first == second
    assert int(first["ledger"]) >= int(first["profit_and_loss"]) + int(first["cash_flow"])
    main(["--landed", small, "--target", target, "--as-of", "2025-07-01"])
    cut = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(cut["ledger"]) <= int(first["ledger"])
    main(["--landed", small, "--target", f"versions:{scratch}/versions"])
    assert dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines()) == first
