"""Run a fleet job from the command line: ``python -m braidlog JOB DATA_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from braidlog.plans.jobs import JOBS
from braidlog.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    arguments = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    output = arguments.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = job(build_session(), **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="braidlog", description="Jobs on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder with the tables")
        command.add_argument(
            "--output", help="a new folder for the result; without it, a preview"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        arg_type = {datetime: _parse_datetime, int: int}.get(type(default), str)
        command.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


if __name__ == "__main__":
    main()
