"""CLI entry point. Run ``python -m mulewatch INPUT_DIR OUTPUT_DIR`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from mulewatch.plans import full_run
from mulewatch.plans.scoring import PREDICTIONS_CSV
from mulewatch.session import build_session
from mulewatch.settings import Settings, apply_overrides
from mulewatch.sources.tables import SchemaError

log = logging.getLogger("mulewatch")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mulewatch", description=full_run.__doc__)
    parser.add_argument(
        "input_dir",
        help="folder with acct_transaction.csv, acct_alert.csv and acct_predict.csv",
    )
    parser.add_argument(
        "output_dir",
        help="folder for all results; a stopped run resumes from what it holds",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help='JSON file of changes, such as {"manual_threshold": 0.35}',
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = apply_overrides(
        Settings(), json.loads(args.settings.read_text()) if args.settings else {}
    )
    try:
        full_run.run(build_session(), args.input_dir, args.output_dir, settings)
    except (FileNotFoundError, SchemaError) as exc:
        log.error("%s", exc)
        return 1
    log.info("the predictions are in %s/%s", args.output_dir, PREDICTIONS_CSV)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
