from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import shelfmatch.llm
from shelfmatch.sources import scratch

LOAD_WITHOUT_PACKAGE = "import pickle, sys; sys.modules['shelfmatch'] = None; pickle.load(sys.stdin.buffer)"


def test_all_members_unpickle_on_executor_without_package_installed(monkeypatch):
    # The staged table registry is the only driver-only state, so clear it before pickling.
    monkeypatch.setattr(scratch, "_staged_folders", {})
    modules = pkgutil.iter_modules(shelfmatch.llm.__path__, "shelfmatch.llm.")
    members = [
        member
        for module in modules
        for member in vars(importlib.import_module(module.name)).values()
        if getattr(member, "__module__", None) == module.name
    ]
    assert len(members) > 100
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=cloudpickle.dumps(members),
        check=True,
    )
