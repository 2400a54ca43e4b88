"""Function discovery, so commands and queries need no separate registry."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType


def get_public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
