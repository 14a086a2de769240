"""Hashtag trends over a feed of short posts. Run `tagtide COMMAND --help` for a command's options."""

import argparse
import logging
from collections.abc import Sequence

from tagtide.cli import analyses, ingest, maintain, posts, results
from tagtide.cli.options import UsageError
from tagtide.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (ingest, results, posts, analyses, maintain):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    spark = build_session(f"tagtide {options.command}")
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        options.run(spark, options)
    except UsageError as error:
        parser.error(str(error))
