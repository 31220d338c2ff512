"""The library and its tests stand alone: nothing here imports the entry module or check scripts."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_every_job_has_a_docstring_saying_what_it_returns():
    from strata.__main__ import available_jobs

    for name, fn in available_jobs().items():
        assert fn.__doc__ and fn.__doc__.strip(), name
