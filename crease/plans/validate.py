"""Validate a stored warehouse: ``python -m crease.plans.validate WAREHOUSE``.

Prints every check and exits with status 1 if one failed.
"""

from __future__ import annotations

import argparse
import sys

from crease.plans.quality import validate_warehouse
from crease.session import build_session
from crease.sources.warehouse import read_warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("warehouse", help="location of the five warehouse tables")
    args = parser.parse_args(argv)
    rows = validate_warehouse(read_warehouse(build_session(), args.warehouse)).collect()
    for row in rows:
        print(f"{'ok    ' if row.passed else 'FAILED'} {row.check_name}: {row.value}")
    return int(not all(row.passed for row in rows))


if __name__ == "__main__":
    sys.exit(main())
