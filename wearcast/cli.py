"""Command-line interface: ``python -m wearcast JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wearcast.models.growth import BoostingSettings
from wearcast.plans import (
    alternatives,
    errors,
    evaluation,
    explanation,
    features,
    histories,
    ingest,
    profiling,
    reports,
    sampling,
    scoring,
    streams,
    structure,
    training,
)
from wearcast.session import build_session
from wearcast.sources import files
from wearcast.sources.outputs import Outputs

JOB_MODULES = (
    ingest,
    profiling,
    features,
    histories,
    sampling,
    training,
    alternatives,
    evaluation,
    scoring,
    streams,
    errors,
    structure,
    explanation,
    reports,
)

# CLI options keyed by parameter name. A job exposes only those in its signature.
OPTIONS = {
    "model_dir": (
        "--model",
        "the model to apply; by default the one in the input folder",
        {},
    ),
    "features": ("--features", "a recipe.json that lists the features to train on", {}),
    "interval": (
        "--interval",
        "keep running, with a batch this often, such as '1 minute'",
        {},
    ),
    "fn_cost": ("--fn-cost", "the cost of a missed failure", {"type": int}),
    "fp_cost": ("--fp-cost", "the cost of a false alarm", {"type": int}),
    "threshold": (
        "--threshold",
        "the probability from which to raise an alarm",
        {"type": float},
    ),
    "without": (
        "--without",
        "the features to leave out",
        {"nargs": "*", "metavar": "FEATURE"},
    ),
    "varied": ("--vary", "the features to chart", {"nargs": "+", "metavar": "FEATURE"}),
    "pairs": (
        "--pair",
        "two features to chart together; may be given again",
        {"nargs": 2, "action": "append", "metavar": "FEATURE"},
    ),
    "n_clusters": (
        "--clusters",
        "the number of clusters of false alarms",
        {"type": int},
    ),
    "focus": (
        "--focus",
        "the cluster, from 0, to contrast with the others",
        {"type": int},
    ),
    "vehicles": (
        "--vehicles",
        "the vehicle ids; by default all",
        {"nargs": "+", "type": int},
    ),
    "sensors": ("--sensors", "the sensors; by default all", {"nargs": "+"}),
    "window": ("--window", "the length of time that counts as recent", {"type": float}),
    "horizon": ("--horizon", "the length of time to look ahead", {"type": float}),
    "reapply": ("--reapply", "deliveries to apply anew", {"nargs": "+", "type": int}),
    "raw_headers": (
        "--raw-headers",
        "read headers such as 171_0 and Spec_0 as s171_0 and spec_0",
        {"action": "store_true"},
    ),
}

# Hyperparameter options for jobs that accept ``settings``. Each overrides the job's default.
SETTINGS = {
    "n_trees": (int, "the number of trees"),
    "max_depth": (int, "the depth of a tree"),
    "learning_rate": (float, "the share of its correction that a tree applies"),
    "row_sample": (float, "the share of the rows that a tree sees"),
    "feature_sample": (float, "the share of the features that a tree sees"),
    "min_leaf_weight": (float, "the least weight of a leaf"),
    "positive_weight": (float, "the factor on the weight of the failures"),
    "l2_penalty": (float, "the shrinkage of leaf values"),
    "max_bins": (int, "the most ranges into which a feature's values fall"),
    "seed": (int, "the seed of all random choices"),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wearcast", description="Run a predictive-maintenance job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="where to write"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        parameters = inspect.signature(job).parameters
        for parameter in filter(OPTIONS.__contains__, parameters):
            flag, help_text, kwargs = OPTIONS[parameter]
            subparser.add_argument(
                flag,
                dest=parameter,
                help=help_text,
                default=argparse.SUPPRESS,
                **kwargs,
            )
        if "settings" in parameters:
            group = subparser.add_argument_group("model settings")
            for setting, (arg_type, help_text) in SETTINGS.items():
                flag = "--" + setting.replace("_", "-")
                default = getattr(parameters["settings"].default, setting)
                group.add_argument(
                    flag,
                    type=arg_type,
                    default=default,
                    help=f"{help_text} ({default})",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and write the returned DataFrame as ``result``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log = logging.getLogger("wearcast")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)

    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if "features" in options:
        options["features"] = files.read_json(spark, options["features"])["features"]
    if "output_dir" in inspect.signature(args.job).parameters:
        options["output_dir"] = args.output
    settings = {name: value for name, value in vars(args).items() if name in SETTINGS}
    try:
        if settings:
            options["settings"] = BoostingSettings(**settings)
        result_df = args.job(spark, args.input, **options)
    except (ValueError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        log.error("%s", error)
        return 1
    Outputs(spark, args.output).report("result", result_df)
    return 0
