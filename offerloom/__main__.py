"""Command-line interface: ``python -m offerloom JOB DATA_DIR [name=value ...]``."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import date

from offerloom.registry import Job, all_jobs
from offerloom.session import build_session


def parse_value(text: str) -> object:
    """Parse a parameter as JSON, falling back to plain text. Convert ISO date strings to dates, including in lists."""

    def parse_dates(value: object) -> object:
        if isinstance(value, list):
            return [parse_dates(element) for element in value]
        is_date = isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value)
        return date.fromisoformat(value) if is_date else value

    try:
        return parse_dates(json.loads(text))
    except json.JSONDecodeError:
        return parse_dates(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "offerloom",
        description="Without a job, lists them; without data, describes it.",
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="the folder of the input tables")
    parser.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="such as out_dir=/lake or top=10",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result into this new folder as Parquet",
    )
    return parser


def _get_job_defaults(job_func: Job) -> dict[str, object]:
    """Return a job's parameter defaults by name, skipping the session and data directory parameters."""
    _, _, *parameters = inspect.signature(job_func).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, describe one, or run one."""
    jobs, parser = all_jobs(), _build_parser()
    options = parser.parse_intermixed_args(argv)
    if options.job is None:
        for name, job_func in jobs.items():
            print(f"{name:28} {inspect.getdoc(job_func).splitlines()[0]}")
        return
    if options.job not in jobs:
        parser.error(f"there is no job named {options.job}")

    job_func = jobs[options.job]
    defaults = _get_job_defaults(job_func)
    if options.data_dir is None:
        print(
            inspect.getdoc(job_func),
            "",
            *(f"  {name}={value!r}" for name, value in defaults.items()),
            sep="\n",
        )
        return

    parameters = {}
    for name, separator, text in (pair.partition("=") for pair in options.parameters):
        if not separator or name not in defaults:
            parser.error(
                f"{options.job} takes name=value for: {', '.join(defaults) or 'nothing'}"
            )
        value = parse_value(text)
        is_single_element = isinstance(defaults[name], tuple | list) and not isinstance(
            value, list
        )
        parameters[name] = [value] if is_single_element else value

    logging.basicConfig()
    logging.getLogger("offerloom").setLevel(logging.INFO)
    result = job_func(build_session(options.master), options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
