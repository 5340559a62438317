"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m cellar <job> <tables-folder> <output-folder> [--master local[*]]
    python -m cellar --list

``<job>`` is a function of ``cellar.plans`` taking ``(spark, folder)``, named
``module.function`` (for example ``tables.replay_log``) or by its function name
alone when that is unique.  The output is written as a new version folder
under ``<output-folder>``; nothing there is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cellar.plans import changelog, feed, keyed, relational, replicas, streams, tables, text

MODULES = [tables, changelog, text, feed, keyed, replicas, streams, relational]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        short = module.__name__.rsplit(".", 1)[1]
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "folder"]):
                out[f"{short}.{name}"] = fn
    return out


def resolve(name: str, known: dict):
    if name in known:
        return known[name]
    matches = [fn for key, fn in known.items() if key.rsplit(".", 1)[1] == name]
    if len(matches) != 1:
        raise SystemExit(f"unknown or ambiguous job {name!r}; see --list")
    return matches[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cellar", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        for key, fn in sorted(known.items()):
            print(f"{key:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    from cellar.session import get_spark
    from cellar.sources import store
    spark = get_spark(args.master) if args.master else get_spark()
    result = resolve(args.job, known)(spark, args.folder)
    path = store.write_version(result, args.output, replace=True)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
