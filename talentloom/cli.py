"""Command-line interface with one subcommand per job and one option per supported job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from talentloom.plans import (
    affinity,
    basic_model,
    boosted,
    career,
    documents,
    embeddings,
    feature_store,
    ingest,
    lessons,
    missing_values,
    overtime,
    pairs,
    profiles,
    scores,
    sparse_models,
    splits,
    stored_runs,
    text_models,
    trainings,
)
from talentloom.session import session_builder
from talentloom.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    *(
        ingest,
        profiles,
        pairs,
        career,
        lessons,
        trainings,
        overtime,
        embeddings,
        affinity,
        feature_store,
    ),
    *(
        documents,
        splits,
        boosted,
        stored_runs,
        basic_model,
        missing_values,
        sparse_models,
        text_models,
        scores,
    ),
    streaming_jobs,
)

# argparse settings by type annotation. Parameters of unsupported types keep their defaults.
_OPTIONS = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _get_option_kwargs(parameter: inspect.Parameter) -> dict | None:
    if is_dataclass(parameter.default):
        return {
            "type": lambda overrides: replace(
                parameter.default, **json.loads(overrides)
            ),
            "metavar": "JSON",
            "help": f"changes to {json.dumps(asdict(parameter.default))}",
        }
    return _OPTIONS.get(parameter.annotation.removesuffix(" | None"))


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="talentloom", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        for parameter in inspect.signature(job).parameters.values():
            if (option_kwargs := _get_option_kwargs(parameter)) is not None:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **option_kwargs
                )
        subparser.add_argument(
            "--save-as",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job selected on the command line, then show its result or write it to Parquet."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_as")
    result_df = job(
        session_builder(f"talentloom {job.__name__}").getOrCreate(), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
