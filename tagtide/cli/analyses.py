"""Commands for stateless, ad hoc analyses of the archive or captured tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from tagtide import plans
from tagtide.cli import options as shared
from tagtide.learning import embeddings, rhythms
from tagtide.operators import (
    cooccurrence,
    history,
    lateness,
    network,
    sketches,
    spellings,
    trends,
)

ARCHIVE_ANALYSES = {
    "counts": trends.total_and_record_counts,
    "top": trends.top_overall,
    "caseless": trends.caseless_trend_lists,
    "velocity": trends.velocity,
    "rollup": trends.rollup,
    "bursts": history.bursts,
    "rank-moves": history.rank_moves,
    "streaks": history.streaks,
    "timelines": history.timelines,
    "lifecycles": history.lifecycles,
    "retention": history.retention,
    "spellings": spellings.preferred_spellings,
    "misspellings": spellings.misspellings,
    "corrected": spellings.corrected_trend_lists,
    "pairs": cooccurrence.pair_lifts,
    "related": cooccurrence.related,
    "rules": cooccurrence.rules,
    "components": network.components,
    "pagerank": network.pagerank,
    "communities": network.communities,
    "rhythms": rhythms.rhythm_clusters,
    "embeddings": embeddings.embed_hashtags,
    "lateness": lateness.lateness_profile,
    "list-stability": lateness.list_stability,
    "lag-quantiles": sketches.lag_quantiles,
}


def add_commands(subparsers) -> None:
    parser = shared.add_command(subparsers, "analyze", _analyze)
    parser.add_argument(
        "analysis",
        choices=ARCHIVE_ANALYSES,
        metavar="ANALYSIS",
        help="one of: %(choices)s",
    )
    shared.add_archive_options(parser)
    parser.add_argument(
        "--since", type=shared.moment, help="only records from this event time on"
    )
    shared.add_output_options(parser)

    parser = shared.add_command(subparsers, "report", _report)
    parser.add_argument(
        "plan",
        nargs="?",
        choices=plans.catalog(),
        metavar="PLAN",
        help="leave out to list them",
    )
    parser.add_argument(
        "--data-dir",
        help="folder of captured tables; leave out to have the plan described",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )
    shared.add_output_options(parser)


def _analyze(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis over the archive that the consumer writes."""
    shared.deliver(
        ARCHIVE_ANALYSES[options.analysis](
            shared.archive(spark, options).read(options.since)
        ),
        options,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined plan over a directory of captured tables."""
    catalog = plans.catalog()
    if options.plan is None:
        _print_functions(catalog)
    elif options.data_dir is None:
        print(inspect.getdoc(catalog[options.plan]))
    else:
        plan = catalog[options.plan]
        shared.deliver(
            plan(
                spark,
                options.data_dir,
                **dict(_parse_parameter(plan, text) for text in options.set),
            ),
            options,
        )


def _print_functions(functions: Mapping[str, Callable]) -> None:
    for name, function in sorted(functions.items()):
        print(f"{name:27}{inspect.getdoc(function).splitlines()[0]}")


def _parse_parameter(plan: plans.Plan, assignment: str) -> tuple[str, int | str]:
    """Parse a NAME=VALUE plan parameter. Integer parameters also accept a duration or an ISO timestamp."""
    name, _, value = assignment.partition("=")
    plan_params = dict(list(inspect.signature(plan).parameters.items())[2:])
    if name not in plan_params:
        raise shared.UsageError(
            f"{plan.__name__} has no parameter {name!r}; it has: {', '.join(plan_params) or 'none'}"
        )
    if plan_params[name].annotation is not int:
        return name, value
    try:
        return name, (
            shared.duration(value)
            if shared.DURATION_PATTERN.fullmatch(value)
            else shared.moment(value)
        )
    except ValueError:
        raise shared.UsageError(
            f"{name} takes a number, a duration or a time, not {value!r}"
        ) from None
