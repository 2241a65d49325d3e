"""Helpers for exposing functions as CLI commands and their parameters as options."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Mapping


def get_command_metadata(function: Callable) -> dict[str, str]:
    """Derive a command's name, help text and description from a function."""
    return {
        "name": function.__name__.replace("_", "-"),
        "help": function.__doc__,
        "description": function.__doc__,
    }


def add_options(
    parser: ArgumentParser,
    function: Callable,
    option_specs: Mapping[str, dict],
    **defaults: object,
) -> None:
    """Add a CLI option for each function parameter listed in ``option_specs``.

    An option is required unless ``defaults`` or the function signature provides a default.
    """
    for name, parameter in inspect.signature(function).parameters.items():
        if name in option_specs:
            default = defaults.get(name, parameter.default)
            kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **option_specs[name]
            )
