"""Run the reporting job from the command line or spark-submit.

    python -m ledgerflow --landed /data/landed --target /data/reporting --as-of 2025-07-01 --scale 2
    spark-submit --py-files ledgerflow.zip ledgerflow/__main__.py --landed s3a://bucket/landed --target s3a://bucket/reporting

Reads the landed tables of ``--landed``, checks the chart, and publishes the
accounts, the ledger and the four statements into ``--target`` (a folder,
``versions:<folder>`` to change all tables at once, or a ``jdbc:`` URL with
``--jdbc-user``/``--jdbc-password-env``), replacing them.
Prints the row count of each published table.
"""

from __future__ import annotations

import argparse
import os

from ledgerflow.plans.publication import publish_snapshot
from ledgerflow.plans.run import PUBLISHED, publish_reporting, published_counts
from ledgerflow.session import build_session
from ledgerflow.sinks.targets import CatalogTarget, FolderTarget, JdbcTarget, Target
from ledgerflow.sinks.versions import VersionedFolder
from ledgerflow.sources.landed import Landed


def _target(args: argparse.Namespace) -> Target:
    if args.target.startswith("jdbc:"):
        properties = {}
        if args.jdbc_user:
            properties["user"] = args.jdbc_user
        if args.jdbc_password_env:
            properties["password"] = os.environ[args.jdbc_password_env]
        if args.jdbc_driver:
            properties["driver"] = args.jdbc_driver
        return JdbcTarget(args.target, properties)
    if args.target.startswith("catalog:"):
        return CatalogTarget(args.target[len("catalog:") :] or "default")
    return FolderTarget(args.target)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Publish the financial statements.")
    parser.add_argument("--landed", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--target", required=True, help="folder, versions:<folder> (all tables at once), catalog:<database> or jdbc:<url>")
    parser.add_argument("--as-of", default=None, help="drop Forecast rows dated before this day (yyyy-MM-dd)")
    parser.add_argument("--scale", type=int, default=None, help="round plan amounts to this many decimals")
    parser.add_argument("--jdbc-user", default=None)
    parser.add_argument("--jdbc-password-env", default=None, help="environment variable holding the password")
    parser.add_argument("--jdbc-driver", default=None, help="JDBC driver class")
    args = parser.parse_args(argv)

    spark = build_session()
    t = Landed(spark, args.landed)
    inputs = {
        "chart": t.account_chart,
        "journal": t.move_lines,
        "accounts": t.erp_accounts,
        "forecast": t.forecast_plan,
        "budget": t.budget_plan,
        "templates": t.template_rows,
        "as_of": args.as_of,
        "scale": args.scale,
    }
    if args.target.startswith("versions:"):
        target = VersionedFolder(spark, args.target[len("versions:") :])
        publish_snapshot(target, **inputs)
        counts = {name: target.read(name).count() for name in PUBLISHED}
    else:
        target = _target(args)
        publish_reporting(spark, target, **inputs)
        counts = {row["table_name"]: row["row_count"] for row in published_counts(spark, target).collect()}
    for name, count in counts.items():
        print(f"{name}\t{count}")


if __name__ == "__main__":
    main()
