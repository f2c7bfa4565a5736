"""Run one job over a folder of tables: ``python -m tidemark <job> <tables_dir> [--out PATH]``.

Without ``--out`` the first rows are shown; with it the whole result is written as Parquet.
``python -m tidemark --list`` names every job.

``python -m tidemark load <tables_dir> --ledger DIR --lake DIR`` loads the rows that came since its last
call with the same ledger and lake, as the folder's ``table_spec`` configures, or a JSON file named with ``--config``.
"""

from __future__ import annotations

import argparse
import inspect

from .jobs import batching, catching_up, lake_history, lake_reports, ledger_reports, loads, staged_reports, stats, streams
from .jobs.wiki import DB_NAME, SOURCE_TABLES
from .sources.config import config_entries
from .sources.tables import read_table

MODULES = (batching, ledger_reports, lake_reports, lake_history, staged_reports, loads, catching_up, stats, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--ledger")
    parser.add_argument("--lake")
    parser.add_argument("--config")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    from .session import local_session
    spark = local_session()
    if args.job == "load":
        if not (args.ledger and args.lake):
            parser.error("load needs --ledger and --lake")
        sources = {t: read_table(spark, args.tables_dir, t) for t in SOURCE_TABLES}
        if args.config:
            entries = loads.config_specs(config_entries(spark.read.text(args.config, wholetext=True), "value"), sources, DB_NAME)
            entries.where("reason <> 'ok'").show(truncate=False)
            specs = loads.good_specs(entries)
        else:
            specs = read_table(spark, args.tables_dir, "table_spec")
        result = loads.load_new_rows(spark, specs, sources, args.ledger, args.lake).report
    else:
        result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
