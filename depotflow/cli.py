"""CLI that exposes each function in `commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from types import ModuleType
from typing import Any, Literal, get_args, get_origin

import depotflow
from depotflow.catalog import public_functions
from depotflow.commands import databases, layers, mart, streams, tables, topic
from depotflow.session import build_session, clearing_up

_COMMAND_MODULES = (topic, streams, layers, mart, databases, tables)

# Help text for shared options. Command-specific options are described in the command's docstring.
_OPTION_HELP = {
    "data": "folder of the input tables, or jdbc: address of their database",
    "topic": "kafka://HOST:PORT/NAME, or a folder",
    "target": "folder to write to",
    "checkpoint": "folder in which the stream records its progress",
    "group": "consumer group on the broker",
    "interval": "time between batches, or 'once' to work off what is there and end",
    "batch_limit": "most messages in a batch, or 0 for no limit",
    "segment_messages": "most messages in a file, if this starts a topic in a folder",
    "entry": "source tag of the log rows",
    "now": "ISO time in UTC, if not the present",
    "since": "ISO time in UTC",
    "run_at": "ISO time in UTC that names the run",
    "layers": "folder that holds stage and current",
    "layer": "folder of one layer, such as LAYERS/stage, or of the enriched log",
    "mart": "folder of the export mart",
    "report": "jdbc: address of the reporting database, or a folder",
}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _COMMAND_MODULES
) -> None:
    """Parse the arguments and run the selected command in a new or existing SparkSession."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(depotflow.__name__).setLevel(logging.INFO)
    with clearing_up():
        options.pop("command")(build_session(), **options)


def build_parser(
    modules: Sequence[ModuleType] = _COMMAND_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per public function in `modules`."""
    parser = argparse.ArgumentParser(prog="depotflow", description=depotflow.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in public_functions(*modules).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            _to_kebab_case(name),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **_build_argument_kwargs(parameter),
            )
    return parser


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    default = parameter.default
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    else:
        param_type, *_ = get_args(param_type) or [param_type]
        kwargs = {"type": _utc_time if param_type is datetime else param_type}
    help_text = _OPTION_HELP.get(parameter.name, "")
    if default is parameter.empty:
        return {**kwargs, "required": True, "help": help_text}
    default_suffix = f" (default: {default})" if default else ""
    return {**kwargs, "default": default, "help": f"{help_text}{default_suffix}"}


def _utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, matching how the tables store timestamps."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.replace(tzinfo=None) - timestamp.utcoffset()
        if timestamp.tzinfo
        else timestamp
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
